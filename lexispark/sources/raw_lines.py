"""Lines of dropped files (JSON Lines or CSV), decoded into entries; bad lines go to quarantine.

JSON Lines: a line must be one JSON object whose ``word``, ``explanation`` and ``category`` are JSON
strings; other keys are ignored. CSV: line 0 of each file is the header; every other line must be
one RFC 4180 record (comma separated, ``"`` quoting, ``""`` for a quote inside) with exactly three
fields in the order word, explanation, category, where an empty unquoted field is missing.

Both formats are decoded by JVM-side expressions (``try_parse_json`` with variant type checks, and
an anchored record pattern), so decoding runs inside the scan task with no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.schemas import ENTRY_COLUMNS
from lexispark.sources.catalog import with_source_rank

FIELDS = ("word", "explanation", "category")

# One CSV field as written: a quoted field (quotes doubled inside, line breaks allowed) or an
# unquoted run without comma, quote or line break. Possessive quantifiers never give anything back,
# so the regex engine needs no stack for lines with very many quotes or fields.
CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'

# A whole line holding exactly three fields, and a whole line holding any number of fields.
CSV_RECORD3 = "^" + CSV_FIELD + "," + CSV_FIELD + "," + CSV_FIELD + r"\z"
CSV_RECORD = "^(?:" + CSV_FIELD + ")(?:," + CSV_FIELD + r")*+\z"

# Quarantine reasons for dropped-file lines.
EMPTY_LINE = "empty_line"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
WRONG_FIELD_COUNT = "wrong_field_count"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
UNKNOWN_FORMAT = "unknown_format"


def _csv_value(raw: Column) -> Column:
    """Decoded value of one raw CSV field; null for an empty unquoted (missing) field."""
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(raw.startswith('"'), F.regexp_replace(inner, '""', '"')).when(raw != "", raw)


def classify_raw_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Every line with its decoded fields, ``is_header``, a ``reason`` (null when valid) and the columns in ``keep``.

    Each line is parsed once, in its own format, in one projection: the JSON parse (``v``) and the
    raw CSV fields become columns. The outcome and the decoded fields are then read from those
    columns through a one-row ``inline`` generator, so that a later filter on ``reason`` stays
    above the parse; a filter pushed below it would repeat the JSON parse once per reference.
    """
    is_csv = F.col("fmt") == "csv"
    is_json = F.col("fmt") == "jsonl"
    parsed = lines.select(
        "line_id",
        "source_id",
        "file_name",
        "line_no",
        "fmt",
        "line",
        *keep,
        F.when(is_json, F.expr("try_parse_json(concat('[', line, ',', xxhash64(line), ']'))")).alias("pair"),
        F.when(is_csv, F.col("line").rlike(CSV_RECORD)).alias("csv_parses"),
        F.when(is_csv, F.col("line").rlike(CSV_RECORD3)).alias("csv_three"),
        *[F.when(is_csv, F.regexp_extract("line", CSV_RECORD3, i)).alias(f"csv_raw_{i}") for i in (1, 2, 3)],
    )

    # The parser stops after one value, so a line is parsed in a list together with its own hash: only
    # a line that is exactly one value leaves the hash in second and last place.
    single = F.expr("try_variant_get(pair, '$[1]', 'bigint') = xxhash64(line) and variant_get(pair, '$[2]') is null")
    parsed = parsed.withColumn("v", F.when(single, F.expr("variant_get(pair, '$[0]')")))
    json_is_object = F.expr("schema_of_variant(v)").startswith("OBJECT")
    json_missing = None
    json_wrong = None
    for name in FIELDS:
        t = F.expr(f"schema_of_variant(variant_get(v, '$.{name}'))")
        missing = t.isNull() | (t == "VOID")
        wrong = ~missing & (t != "STRING")
        json_missing = missing if json_missing is None else (json_missing | missing)
        json_wrong = wrong if json_wrong is None else (json_wrong | wrong)
    csv_values = {name: _csv_value(F.col(f"csv_raw_{i}")) for i, name in enumerate(FIELDS, start=1)}
    csv_missing = csv_values["word"].isNull() | csv_values["explanation"].isNull() | csv_values["category"].isNull()

    is_header = is_csv & (F.col("line_no") == 0)
    reason = (
        F.when(is_header, F.lit(None).cast("string"))
        .when(F.col("line") == "", F.lit(EMPTY_LINE))
        .when(is_json & F.col("v").isNull(), F.lit(MALFORMED))
        .when(is_json & ~json_is_object, F.lit(NOT_OBJECT))
        .when(is_json & json_missing, F.lit(MISSING_FIELD))
        .when(is_json & json_wrong, F.lit(WRONG_TYPE))
        .when(is_json, F.lit(None).cast("string"))
        .when(is_csv & ~F.col("csv_parses"), F.lit(MALFORMED))
        .when(is_csv & ~F.col("csv_three"), F.lit(WRONG_FIELD_COUNT))
        .when(is_csv & csv_missing, F.lit(MISSING_FIELD))
        .when(is_csv, F.lit(None).cast("string"))
        .otherwise(F.lit(UNKNOWN_FORMAT))
    )
    decoded = {
        name: F.when(is_json, F.expr(f"variant_get(v, '$.{name}', 'string')")).otherwise(csv_values[name])
        for name in FIELDS
    }
    outcome = F.struct(
        is_header.alias("is_header"),
        reason.alias("reason"),
        *[decoded[name].alias(name) for name in FIELDS],
    )
    return parsed.select("line_id", "source_id", "file_name", "line_no", "fmt", *keep, F.inline(F.array(outcome)))


def parse_raw_entry_lines(classified: DataFrame, ranks: DataFrame, *keep: str) -> DataFrame:
    """Valid entry lines as priority-ordered entries; ``seq`` is the line id."""
    valid = classified.where(~F.col("is_header") & F.col("reason").isNull()).select(
        "source_id", "word", "explanation", "category", F.col("line_id").alias("seq"), *keep
    )
    return with_source_rank(valid, ranks).select(*ENTRY_COLUMNS, *keep)


def raw_line_quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines with their line id, file and reason."""
    return classified.where(~F.col("is_header") & F.col("reason").isNotNull()).select(
        "line_id", "source_id", "file_name", "line_no", "fmt", "reason"
    )


def raw_line_rejections_by_file(classified: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per file: lines read, header lines, accepted entries and rejected lines.

    A valid line counts as accepted only when its source is known, matching the parsed entries.
    """
    known = classified.join(ranks.select("source_id", F.lit(True).alias("known")), "source_id", "left")
    accepted = ~F.col("is_header") & F.col("reason").isNull() & F.col("known").isNotNull()
    per_file = known.groupBy("file_name").agg(
        F.max("source_id").alias("source_id"),
        F.max("fmt").alias("fmt"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("fmt") == "csv", 1).otherwise(0)).cast("long").alias("header"),
        F.count_if(accepted).alias("accepted"),
    )
    return per_file.select(
        "file_name",
        "source_id",
        "fmt",
        "lines",
        "header",
        "accepted",
        (F.col("lines") - F.col("header") - F.col("accepted")).alias("rejected"),
    )


# Reference SQL (DuckDB) of every dropped-file line with its decoded fields and validity.
RAW_LINES_SQL = """
SELECT line_id, source_id, file_name, line_no, fmt,
       (fmt = 'csv' AND line_no = 0) AS is_header,
       CASE WHEN fmt = 'jsonl' AND line <> '' AND json_valid(line) THEN
              json_type(line) = 'OBJECT'
              AND coalesce(json_type(line, '$.word') = 'VARCHAR', false)
              AND coalesce(json_type(line, '$.explanation') = 'VARCHAR', false)
              AND coalesce(json_type(line, '$.category') = 'VARCHAR', false)
            WHEN fmt = 'jsonl' THEN false
            WHEN fmt = 'csv' THEN
              regexp_full_match(line, '("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*)')
              AND regexp_extract(line, '^("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*)$', 1) <> ''
              AND regexp_extract(line, '^("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*)$', 2) <> ''
              AND regexp_extract(line, '^("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*)$', 3) <> ''
            ELSE false END AS ok,
       line
FROM raw_entry_lines
"""

# Reference SQL (DuckDB) of the decoded entries of valid dropped-file lines.
RAW_ENTRIES_SQL = """
SELECT CASE WHEN r.fmt = 'jsonl' THEN json_extract_string(r.line, '$.word') ELSE r.f1 END AS word,
       CASE WHEN r.fmt = 'jsonl' THEN json_extract_string(r.line, '$.explanation') ELSE r.f2 END AS explanation,
       CASE WHEN r.fmt = 'jsonl' THEN json_extract_string(r.line, '$.category') ELSE r.f3 END AS category,
       s.source_rank, r.line_id AS seq
FROM (SELECT *,
        CASE WHEN fmt = 'csv' THEN list_transform(
          [regexp_extract(line, '^("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*)$', 1),
           regexp_extract(line, '^("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*)$', 2),
           regexp_extract(line, '^("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*),("[^"]*(?:""[^"]*)*"|[^",\\r\\n]*)$', 3)],
          lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END AS fs,
        fs[1] AS f1, fs[2] AS f2, fs[3] AS f3
      FROM raw_lines WHERE ok AND NOT is_header) r
JOIN lexicon_sources s ON s.source_id = r.source_id
"""

# Reference SQL (DuckDB) of lines, headers, accepted and rejected lines per dropped file.
RAW_REJECTIONS_SQL = """
SELECT file_name, max(source_id) AS source_id, max(fmt) AS fmt, count(*)::BIGINT AS lines,
       max(CASE WHEN fmt = 'csv' THEN 1 ELSE 0 END)::BIGINT AS header,
       count(*) FILTER (WHERE ok AND NOT is_header AND source_id IN (SELECT source_id FROM lexicon_sources))::BIGINT AS accepted,
       (count(*) - max(CASE WHEN fmt = 'csv' THEN 1 ELSE 0 END)
        - count(*) FILTER (WHERE ok AND NOT is_header AND source_id IN (SELECT source_id FROM lexicon_sources)))::BIGINT AS rejected
FROM raw_lines GROUP BY file_name
"""
