"""CSV ingest against a brute-force line parser written in plain Python."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from txmonitor import config
from txmonitor.plans import jobs
from txmonitor.sources.tables import read_csv_lines

NAMES = list(config.PAYLOAD_COLUMNS)
MONEY = set(config.MONEY_COLUMNS)


def split_fields(text: str):
    """Split on commas outside double quotes; None when quoting is malformed."""
    fields, cur, quoted, i = [], "", False, 0
    while i < len(text):
        ch = text[i]
        if quoted:
            cur += ch
            if ch == '"':
                quoted = False
        elif ch == ",":
            fields.append(cur)
            cur = ""
        else:
            if ch == '"':
                quoted = True
            cur += ch
        i += 1
    fields.append(cur)
    out = []
    for f in fields:
        if '"' not in f:
            out.append(f)
        elif re.fullmatch(r'"(?:[^"]|"")*"', f):
            out.append(f[1:-1].replace('""', '"'))
        else:
            return None
    return out


def expected_rows(rows):
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    out = []
    for name, lines in by_file.items():
        first = min(r["landed_at"] for r in lines)
        copy = sorted((r for r in lines if r["landed_at"] == first), key=lambda r: r["line_no"])
        text_of = {r["line_no"]: re.sub("\r$", "", r["line"]) for r in copy}
        header = text_of.get(1)
        hfields = header.split(",") if header is not None else []
        header_ok = header is not None and sorted(hfields) == sorted(NAMES)
        for r in copy:
            text = text_of[r["line_no"]]
            if r["line_no"] == 1 or re.fullmatch(r"\s*", text) or text == header:
                continue
            if not header_ok:
                continue
            fields = split_fields(text)
            if fields is None or len(fields) != 11:
                continue
            values = dict(zip(hfields, fields))
            ok, typed = True, {}
            for n in NAMES:
                v = values[n]
                if v == "" and n not in ("isFraud", "isFlaggedFraud"):
                    typed[n] = None
                elif n == "step":
                    ok &= bool(re.fullmatch(r"-?[0-9]+", v)) and -(2**31) <= int(v) < 2**31
                    typed[n] = int(v) if ok else None
                elif n in MONEY:
                    ok &= bool(re.fullmatch(r"-?[0-9]{1,13}(\.[0-9]{1,2})?", v))
                    typed[n] = Decimal(v).quantize(Decimal("0.01")) if ok else None
                elif n in ("isFraud", "isFlaggedFraud"):
                    ok &= v in ("0", "1")
                    typed[n] = int(v) if ok else None
                elif n == "type":
                    ok &= len(v) <= 20
                    typed[n] = v
                else:
                    ok &= len(v) <= 50
                    typed[n] = v
            if ok:
                out.append((r["line_id"], name, r["line_no"], *[typed[n] for n in NAMES]))
    return sorted(out)


LINES = "line_id bigint, file_name string, line_no int, landed_at timestamp, line string"


def test_files_are_loaded_once_whatever_else_arrives(spark, sf0001, tmp_path):
    data, tables = tmp_path / "data", tmp_path / "tables"
    for name in ("payments", "model_scores", "payment_csv_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(data / f"{name}.parquet"))
    spark.conf.set("spark.txmonitor.tables.dir", str(tables))
    try:
        rows = jobs.ingest_payment_files(spark, str(data))
        stored = next(tables.glob("txmonitor-tables/*")) / "ingested/payments"
        count, payments = rows.count(), jobs.daily_volume(spark, str(data)).agg({"txn_count": "sum"}).first()[0]
        assert spark.read.parquet(str(stored)).count() == count > 0

        # The files land again and payments are appended: a job sees the new payments, but loads no file twice.
        lines = read_csv_lines(spark, sf0001)
        again = lines.selectExpr("line_id + 1000000000 AS line_id", "file_name", "line_no", "landed_at + INTERVAL 9 DAYS AS landed_at", "line")
        again.write.mode("append").parquet(str(data / "payment_csv_lines.parquet"))
        more = spark.read.parquet(f"{sf0001}/payments.parquet").selectExpr("* EXCEPT (txn_id, step)", "txn_id + 1000000000 AS txn_id", "step + 24 AS step")
        more.write.mode("append").parquet(str(data / "payments.parquet"))
        assert jobs.ingest_payment_files(spark, str(data)).count() == count
        assert spark.read.parquet(str(stored)).count() == count
        assert jobs.daily_volume(spark, str(data)).agg({"txn_count": "sum"}).first()[0] > payments
    finally:
        spark.conf.unset("spark.txmonitor.tables.dir")
