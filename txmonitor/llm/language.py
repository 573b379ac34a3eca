"""Language of documents: first the family, then support vector machines between its languages."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmonitor.llm.common import fold, whole_text

UNKNOWN = "und"  # language of texts without letters
UNCODED = "mis"  # language of texts with letters where no language was learned
BUCKETS = 1 << 15  # hashed letter sequences
HELD_OUT_FOLDS, HELD_OUT_FOLD = 5, 0

#: Family of languages by code; any other language is a family of its own.
FAMILIES = {
    **dict.fromkeys(("de", "en", "nl", "sv", "da", "no", "is"), "germanic"),
    **dict.fromkeys(("fr", "es", "it", "pt", "ro", "ca"), "romance"),
    **dict.fromkeys(("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"), "slavic"),
}

_only_letters = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letter_sequences(text: str) -> np.ndarray:
    """Buckets of all sequences of three and four bytes of a text in lower case, with blanks for what isn't a letter."""
    letters = f"  {text.lower()}  ".encode().translate(_only_letters)
    units = np.frombuffer(letters, "uint8").astype("uint32")
    three = units[:-3] | units[1:-2] << np.uint32(8) | units[2:-1] << np.uint32(16)
    both = np.concatenate([three, three | units[3:] << np.uint32(24)])
    return (both * np.uint32(2654435761)) >> np.uint32(17)


def fit_machine(texts: list[np.ndarray], sides: np.ndarray, rounds: int = 12, cost: float = 50.0) -> np.ndarray:
    """Weights of a linear support vector machine for texts on side +1 or -1, by dual coordinate descent.

    A text is the share of each bucket among its sequences, times 16.
    """
    rows = []
    for text in texts:
        buckets, counts = np.unique(text, return_counts=True)
        rows.append((buckets, 16 * counts / len(text)))
    squares = np.array([values @ values for _, values in rows])
    weights, alphas, random = np.zeros(BUCKETS), np.zeros(len(rows)), np.random.default_rng(42)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            buckets, values = rows[i]
            slack = 1 - sides[i] * (weights[buckets] @ values)
            alpha = min(max(alphas[i] + slack / squares[i], 0.0), cost)
            weights[buckets] += (alpha - alphas[i]) * sides[i] * values
            alphas[i] = alpha
    return 16 * weights


@dataclass(frozen=True)
class LanguageModel:
    """Machines as ``(kind, one, other)``: a family against all others, or a language against another of its family."""

    languages: dict[str, str]
    machines: list[tuple[str, str, str]]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language of a whole text, and how sure the machines are that gave it, from 0 to 1."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0
        margins = dict(zip(self.machines, self.weights[letter_sequences(text)].mean(axis=0).tolist(), strict=True))
        families = {one: margin for (kind, one, _), margin in margins.items() if kind == "family"}
        family = max(families, key=families.get) if families else next(iter(self.languages.values()))
        wins = {name: [0, 0.0] for name, of in self.languages.items() if of == family}
        for (kind, one, other), margin in margins.items():
            if kind == "pair" and one in wins:
                wins[one if margin > 0 else other][0] += 1
                wins[one][1] += margin
                wins[other][1] -= margin
        found = max(wins, key=wins.get)
        own = [margin if one == found else -margin for (kind, one, other), margin in margins.items() if kind == "pair" and found in (one, other)]
        surest = min([*own, families.get(family, 4.0)])
        return found, float(1 / (1 + np.exp(-2 * np.clip(surest, -20, 20))))

    def column(self, text: str = "text") -> Column:
        """``lang_pred`` and ``score`` of the texts in a column, as a struct."""

        @F.pandas_udf("lang_pred string, score double")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.predict(one) for one in texts], columns=["lang_pred", "score"])

        return predicted(F.col(text).cast("string"))


def lowest_hashes(ids: DataFrame, per_language: int) -> DataFrame:
    """The ``per_language`` rows of each ``lang`` with the lowest hashes of ``doc_id``.

    Counts of 4096 ranges of hashes tell which ranges hold those rows, so only these ranges are sorted.
    """
    ranged = ids.withColumns({"hash": F.xxhash64("doc_id"), "range": F.shiftright(F.xxhash64("doc_id"), 52)})
    lower = Window.partitionBy("lang").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("lang", "range").agg(F.count("*").alias("size")).withColumn("before", F.sum("size").over(lower))
    needed = counts.where(F.coalesce("before", F.lit(0)) < per_language).select("lang", "range")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id"))
    return ranged.join(F.broadcast(needed), ["lang", "range"]).withColumn("nth", nth).where(F.col("nth") <= per_language).select("doc_id", "lang")


def fit_languages(labelled: DataFrame, per_language: int = 1500, families: dict[str, str] | None = None) -> LanguageModel:
    """Fit all machines on ``text`` and ``lang`` of at most ``per_language`` documents of each language.

    The sample is the documents with the lowest hashes of their ids. Each machine is fitted in a task of
    its own; the driver gets their weights, 256 KB each.
    """
    families = FAMILIES if families is None else families
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = lowest_hashes(usable.select("doc_id", "lang"), per_language)
    languages = {lang: families.get(lang, lang) for (lang,) in sorted(usable.select("lang").distinct().collect())}
    groups = sorted(set(languages.values()))
    machines = [("family", group, "") for group in groups if len(groups) > 1]
    machines += [("pair", a, b) for a, b in combinations(languages, 2) if languages[a] == languages[b]]
    if not machines:
        return LanguageModel(languages, [], np.zeros((BUCKETS, 0)))

    sides = [
        (number, lang, (1 if of == one else -1) if kind == "family" else (1 if lang == one else -1))
        for number, (kind, one, other) in enumerate(machines)
        for lang, of in languages.items()
        if kind == "family" or lang in (one, other)
    ]
    roles = labelled.sparkSession.createDataFrame(sides, "machine int, lang string, side int")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "side"])
        weights = fit_machine([letter_sequences(text) for text in rows.text], rows.side.to_numpy())
        return pd.DataFrame({"machine": rows.machine.iloc[:1], "weights": [weights]})

    sample = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    fitted = (
        sample.join(F.broadcast(roles), "lang").groupBy("machine").applyInPandas(fit, "machine int, weights array<double>")
    ).collect()
    weights = np.zeros((BUCKETS, len(machines)), "float32")
    for row in fitted:
        weights[:, row.machine] = row.weights
    return LanguageModel(languages, machines, weights)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every whole text, learned from the ``lang`` of four fifths of the documents.

    Rows whose ``doc_id`` has a CRC-32 that five divides are never learned from. Returns one row for each
    input row: ``doc_id, held_out, lang_pred, score``. Texts that are missing or have no letter are ``und``
    with a score of 0, as are all texts where no document has a language.
    """
    held_out = fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.column().alias("found")).select("doc_id", "held_out", "found.*")


def drop_without_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have no language: those without a text or without a letter in it.

    Where no document has a language to learn from, all other texts stay as well.
    """
    columns = docs.columns
    model = fit_languages(docs.where((fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD) & (F.col("lang") != UNKNOWN)))
    if not model.languages:
        model = replace(model, languages={UNCODED: UNCODED})
    return docs.where(model.column()["lang_pred"] != UNKNOWN).select(*columns)
