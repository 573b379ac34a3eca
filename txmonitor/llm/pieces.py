"""Encoding of documents to the pieces of a SentencePiece vocabulary with merges, and decoding."""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txmonitor.llm.common import small_batches, whole_text

SPACE = "▁"  # stands for a space inside the pieces of the vocabulary
KEPT_WORDS = 700_000  # encoded words that one worker remembers before it starts anew, about 150 MB
LONG_WORD = 500  # code points from which a word has an agenda of its own
NEVER = np.iinfo("int64").max


class PieceEncoder:
    """Encodes as the library does, by merging the best pair of neighbouring symbols first.

    No piece of such a vocabulary has a space mark behind another character, so a merge never
    crosses the start of a word. Words are therefore encoded on their own, and once only. All new
    words of a batch share one agenda of adjacent pairs, ordered within a word by score and then
    from left to right; in each round every word merges the first pair of its agenda. A long word has an
    agenda of its own, as most rounds would only be for it.

    The batch of new words also goes through the sentencepiece library; if an encoding differs, a
    ``ValueError`` ends the task.
    """

    def __init__(self, model_file: str) -> None:
        self.library = library = SentencePieceProcessor(model_file=model_file)
        special = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
        ids = {library.id_to_piece(i): i for i in range(len(library)) if not any(kind(i) for kind in special)}
        if library.normalize(" a  b ") != "▁▁a▁▁b▁" or any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ids):
            raise ValueError(f"{model_file} changes white space or has pieces that span words")
        self.letters = np.full(0x110000, -1, "int64")
        self.letters[[ord(piece) for piece in ids if len(piece) == 1]] = [i for piece, i in ids.items() if len(piece) == 1]
        self.bytes = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        ranks = {score: rank for rank, score in enumerate(sorted({library.get_score(i) for i in ids.values()}, reverse=True))}
        pairs = sorted(
            (ids[piece[:cut]] << 32 | ids[piece[cut:]], i, ranks[library.get_score(i)])
            for piece, i in ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in ids and piece[cut:] in ids
        )
        self.pairs, self.joined, self.ranks = (np.array(column, "int64") for column in zip(*pairs, strict=True))
        self.merged = dict(zip(self.pairs.tolist(), zip(self.joined.tolist(), self.ranks.tolist())))
        self.start = {"": np.array([ids[SPACE]], "int32").tobytes()}
        self.known = dict(self.start)
        self.units = re.compile(" +[^ ]*").findall

    def agenda(self, symbols: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Order in which the pairs of the given symbols are due, ``NEVER`` where the two don't form a piece."""
        pair = symbols[left] << 32 | symbols[right]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at] << 32 | left, NEVER)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, -1 for characters without a piece, and the number of ids of each word."""
        symbols = self.letters[np.frombuffer("".join(words).encode("utf-32-le"), "uint32")]
        sizes = np.fromiter(map(len, words), "int64", len(words))
        owner = np.repeat(np.arange(len(words)), sizes)
        following, previous = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        last = np.zeros(len(symbols), bool)
        last[np.cumsum(sizes) - 1] = True
        alive = np.ones(len(symbols), bool)
        due = np.full(len(symbols), NEVER)
        inner = np.flatnonzero(~last)
        due[inner] = self.agenda(symbols, inner, inner + 1)
        pending = np.arange(len(symbols))  # symbols of the words that may still merge
        while len(pending):
            heads = np.flatnonzero(np.diff(owner[pending], prepend=-1))
            first = np.minimum.reduceat(due[pending], heads)
            left = first[first != NEVER] & 0xFFFFFFFF
            right = following[left]
            symbols[left] = self.joined[np.searchsorted(self.pairs, symbols[left] << 32 | symbols[right])]
            alive[right], last[left], following[left] = False, last[right], following[right]
            inner = left[~last[left]]
            previous[following[inner]] = inner
            due[left] = NEVER
            due[inner] = self.agenda(symbols, inner, following[inner])
            behind = left[previous[left] >= 0]
            behind = behind[owner[previous[behind]] == owner[behind]]
            due[previous[behind]] = self.agenda(symbols, previous[behind], behind)
            goes_on = np.repeat(first != NEVER, np.diff([*heads, len(pending)]))
            pending = pending[goes_on & alive[pending]]
        return symbols[alive], np.bincount(owner[alive], minlength=len(words))

    def merge_long(self, word: str) -> np.ndarray:
        """Ids of one word as in :meth:`merge`, in a time that grows little faster than its length."""
        symbols = self.letters[np.frombuffer(word.encode("utf-32-le"), "uint32")]
        places = np.arange(len(symbols) - 1)
        agenda = [(due, 0) for due in self.agenda(symbols, places, places + 1).tolist() if due != NEVER]
        heapify(agenda)
        ids, following, previous = symbols.tolist(), [*range(1, len(symbols) + 1)], [*range(-1, len(symbols) - 1)]
        changes = [0] * len(symbols)  # of a symbol and the one behind it; entries from before a change are void
        while agenda:
            due, seen = heappop(agenda)
            left = due & 0xFFFFFFFF
            if changes[left] != seen:
                continue
            right = following[left]
            ids[left] = self.merged[ids[left] << 32 | ids[right]][0]
            ids[right], following[left] = None, following[right]
            changes[right] = -1
            if following[left] < len(ids):
                previous[following[left]] = left
            for place in (left, previous[left]):
                if place >= 0:
                    changes[place] += 1
                    if following[place] < len(ids) and (pair := self.merged.get(ids[place] << 32 | ids[following[place]])):
                        heappush(agenda, (pair[1] << 32 | place, changes[place]))
        return np.array([symbol for symbol in ids if symbol is not None], "int64")

    def merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """What :meth:`merge` returns, with long words on their own."""
        long = [place for place, word in enumerate(words) if len(word) > LONG_WORD]
        if not long:
            return self.merge(words)
        short = [word for word in words if len(word) <= LONG_WORD]
        ids, counts = self.merge(short) if short else (np.zeros(0, "int64"), np.zeros(0, "int64"))
        parts = np.split(ids, np.cumsum(counts)[:-1]) if short else []
        for place in long:
            parts.insert(place, self.merge_long(words[place]))
        return np.concatenate(parts), np.array([*map(len, parts)])

    def learn(self, words: list[str]) -> None:
        """Encode new words, each behind a space, and check them against the library."""
        marked = [SPACE + word.replace(" ", SPACE) for word in words]
        ids, counts = self.merge_all(marked)
        if (ids < 0).any():  # characters without a piece of their own become the pieces of their bytes
            letters = np.frombuffer("".join(marked).encode("utf-32-le"), "uint32")
            unknown = map(chr, letters[self.letters[letters] < 0].tolist())
            spelled = [[self.bytes[byte] for byte in next(unknown).encode()] if i < 0 else [i] for i in ids.tolist()]
            sizes = np.fromiter(map(len, spelled), "int64", len(spelled))
            counts = np.add.reduceat(sizes, np.cumsum([0, *counts[:-1]]))
            ids = np.fromiter(chain.from_iterable(spelled), "int64", sizes.sum())
        expected = self.library.encode(words, num_threads=1)
        sizes = np.fromiter(map(len, expected), "int64", len(expected))
        if not np.array_equal(counts, sizes) or not np.array_equal(ids, np.fromiter(chain.from_iterable(expected), "int64")):
            raise ValueError("the sentencepiece library encodes some words differently")
        blob, ends = ids.astype("int32").tobytes(), (4 * np.cumsum(counts)).tolist()
        self.known.update(zip(words, map(blob.__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def words(self, text: str) -> list[str]:
        """The words of a text; spaces beyond the one before each word stay with the word behind them."""
        if not text or "  " in text or text[0] == " " or text[-1] == " ":
            return [word[1:] for word in self.units(f" {text}" if text else text)]
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, with the id that ends a text."""
        if len(self.known) > KEPT_WORDS:
            self.known = dict(self.start)
        end = np.array([self.library.eos_id()], "int32").tobytes()
        words = [self.words(text.replace(SPACE, " ")) for text in texts]
        if new := [*set(chain.from_iterable(words)).difference(self.known)]:
            self.learn(new)
        look_up = self.known.__getitem__
        return [np.frombuffer(b"".join(map(look_up, text)) + end, "int32") for text in words]


_encoders: dict[str, PieceEncoder] = {}  # lives as long as the Python worker, so later tasks know its words


def encode_documents(docs: DataFrame, model_file: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """Ids of every whole text, with an end id only, and the text that these ids decode to.

    ``model_file`` is a SentencePiece model of the merge type, at a path that every executor can open.
    Returns ``doc_id, ids, decoded`` and the columns named in ``carried``, one row for each input row, in
    their order. A missing or empty text has the end id alone and decodes to an empty text. Repeated rows
    are encoded each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _encoders:
            _encoders[model_file] = PieceEncoder(model_file)
        encoder = _encoders[model_file]
        for batch in small_batches(batches, 500):
            ids = encoder.encode(batch.column(1).to_pylist())
            offsets = np.cumsum([0, *map(len, ids)], dtype="int32")
            decoded = encoder.library.decode([text.tolist() for text in ids])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                    pa.array(decoded, pa.string()),
                    *batch.columns[2:],
                ],
                ["doc_id", "ids", "decoded", *carried],
            )

    rows = docs.select("doc_id", whole_text().alias("text"), *carried)
    kinds = {name: docs.schema[name].dataType.simpleString() for name in ("doc_id", *carried)}
    more = "".join(f", {name} {kinds[name]}" for name in carried)
    return rows.mapInArrow(run, f"doc_id {kinds['doc_id']}, ids array<int>, decoded string{more}")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Length and digests of what :func:`encode_documents` returns, to compare encodings without their ids."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
