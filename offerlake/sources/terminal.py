"""Terminal exports: raw CSV text lines checked strictly and turned into event records.

Each line is checked with Spark's own regular expressions, so the work stays
in the JVM and spreads over all tasks. A field that starts with a double quote
ends at the next quote that is not doubled and must be followed by a comma or
the end of the line; '""' inside stands for one quote. Any other quote is bad
quoting. The header of a file is its line 1 and must be exactly
customer_id,event,value,time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions import parsing as P
from offerlake.functions.measures import COMPLETED, RECEIVED, TRANSACTION, VIEWED
from offerlake.sources import schemas

HEADER = ",".join(schemas.EVENT_RECORD_FIELDS)

def field_pattern(separator: str) -> str:
    """One field: a quoted field with doubled quotes inside, or an unquoted field without quotes."""
    return rf'(?:"(?:[^"]++|"")*+"|[^{separator}"]*+)'


REASONS = ("bad header", "blank", "repeated header", "bad quoting", "field count", "missing field")


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    """A field without its enclosing quotes and with doubled quotes undone."""
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(text: Column, separator: str = ",") -> Column:
    """The unquoted fields of a well-quoted line; null when the quoting is bad."""
    field = field_pattern(separator)
    # Matched with a separator in front, no field is an empty match.
    raw = F.regexp_extract_all(F.concat(F.lit(separator), text), F.lit(f"{separator}({field})"), 1)
    return F.when(text.rlike(rf"^{field}(?:{separator}{field})*+\z"), F.transform(raw, unquote))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with `fields` and `reason` (null when accepted).

    Line 1 of a file with a good header is dropped: it is neither accepted nor
    rejected. The header check joins a table of one row per file.
    """
    with_text = lines.select("source_file", "line_no", strip_carriage_return(F.col("line")).alias("text"))
    headers = with_text.where(F.col("line_no") == 1).select(
        "source_file", (F.col("text") == F.lit(HEADER)).alias("_good_header")
    )
    marked = (
        with_text.join(headers, "source_file", "left")
        .withColumn("_good_header", F.coalesce("_good_header", F.lit(False)))
        .withColumn("fields", split_fields(F.col("text")))
    )
    key_missing = (
        (F.element_at("fields", 1) == "") | (F.element_at("fields", 2) == "") | (F.element_at("fields", 4) == "")
    )
    reason = (
        F.when(~F.col("_good_header"), "bad header")
        .when(F.col("text") == "", "blank")
        .when(F.col("text") == F.lit(HEADER), "repeated header")
        .when(F.col("fields").isNull(), "bad quoting")
        .when(F.size("fields") != 4, "field count")
        .when(key_missing, "missing field")
    )
    return (
        marked.where(~(F.col("_good_header") & (F.col("line_no") == 1)))
        .withColumn("reason", reason)
        .select("source_file", "line_no", "fields", "reason")
    )


def validate_terminal_lines(lines: DataFrame) -> DataFrame:
    """One row per rejected line: source_file, line_no, reason."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")


def terminal_records(lines: DataFrame) -> DataFrame:
    """One event record per accepted line, fields in header order, with source_file and line_no."""
    accepted = classify_lines(lines).where(F.col("reason").isNull())
    return accepted.select(
        "source_file",
        "line_no",
        *[F.element_at("fields", i + 1).alias(name) for i, name in enumerate(schemas.EVENT_RECORD_FIELDS)],
    )


BYTE_ORDER_MARK = "\ufeff"
EVENT_LABELS = (RECEIVED, VIEWED, COMPLETED, TRANSACTION)


def _file_columns(names: Column) -> Column:
    """Positions of the record fields in a header's names; null unless it names all of them and nothing else."""
    complete = F.sort_array(names) == F.array(*[F.lit(n) for n in sorted(schemas.EVENT_RECORD_FIELDS)])
    return F.when(complete, F.array(*[F.array_position(names, n).cast("int") for n in schemas.EVENT_RECORD_FIELDS]))


def _in_order(fields: Column, positions: Column) -> Column:
    """Four fields as a record, read from the given positions."""
    values = [F.get(fields, F.get(positions, F.lit(i)) - 1) for i in range(len(schemas.EVENT_RECORD_FIELDS))]
    return F.struct(*[v.alias(name) for v, name in zip(values, schemas.EVENT_RECORD_FIELDS)])


def _looks_like_event(record: Column) -> Column:
    """Whether a record's event, time and value hold what their names say."""
    looks = (
        record["event"].isin(*EVENT_LABELS) & P.read_time(record["time"]).isNotNull() & record["value"].startswith("{")
    )
    return F.coalesce(looks, F.lit(False))


def read_rejected_files(lines: DataFrame) -> DataFrame:
    """The lines of files with a bad header, each as a record or with a reason why it is none.

    Lines are split at commas, or at semicolons where commas don't give four fields. A header may
    name the columns in another order than the fields have, so of the usual order and the header's
    the one counts that more lines of the file look right in; the usual one on a tie. Both joins
    add a table with one row per file.
    """
    text = strip_carriage_return(F.col("line"))
    by_comma, by_semicolon = (split_fields(F.col("text"), separator) for separator in ",;")
    split = F.when(F.size(by_comma) == 4, by_comma).when(F.size(by_semicolon) == 4, by_semicolon).otherwise(
        F.coalesce(by_comma, by_semicolon)
    )
    first = lines.where(F.col("line_no") == 1).select("source_file", text.alias("header"))
    names = first.withColumn("text", F.ltrim("header", F.lit(BYTE_ORDER_MARK))).withColumn("names", split)
    heads = names.select("source_file", (F.col("header") == HEADER).alias("good"), _file_columns(F.col("names")).alias("own"))
    usual = F.array(*[F.lit(i + 1) for i in range(len(schemas.EVENT_RECORD_FIELDS))])
    rejected = (
        lines.select("source_file", "line_no", text.alias("text"))
        .join(heads, "source_file", "left")
        .where(~F.coalesce("good", F.lit(False)))
        .withColumn("fields", split)
        .withColumn("is_header", F.col("text").contains(schemas.EVENT_RECORD_FIELDS[0]))
    )
    records = rejected.where(~F.col("is_header") & (F.size("fields") == 4))
    orders = records.groupBy("source_file").agg(
        *[
            F.count_if(_looks_like_event(_in_order(F.col("fields"), order))).alias(name)
            for name, order in (("as_usual", usual), ("as_named", F.col("own")))
        ]
    )
    order = F.when(F.col("as_named") > F.col("as_usual"), F.col("own")).otherwise(usual)
    read = rejected.join(orders, "source_file", "left").withColumn("record", _in_order(F.col("fields"), order))
    key_missing = (F.col("record.customer_id") == "") | (F.col("record.event") == "") | (F.col("record.time") == "")
    reason = (
        F.when(F.col("is_header"), "header")
        .when(F.col("text") == "", "blank")
        .when(F.col("fields").isNull(), "bad quoting")
        .when(F.size("fields") != 4, "field count")
        .when(key_missing, "missing field")
    )
    return read.select("source_file", "line_no", "record.*", reason.alias("reason"))


def append_new_records(records: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Records whose (source_file, line_no) the existing table does not hold yet."""
    if existing is None:
        return records
    return records.join(existing.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")


# DuckDB statements of the checks above, used to test them (RE2 needs no possessive quantifiers).
_SQL_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'
_SQL_CLASSIFIED = f"""
WITH l AS (SELECT source_file, line_no, regexp_replace(line, '\\r$', '') AS text FROM event_lines),
h AS (SELECT source_file, text = '{HEADER}' AS good FROM l WHERE line_no = 1),
f AS (
  SELECT l.*, coalesce(h.good, false) AS good,
         CASE WHEN regexp_full_match(text, '{_SQL_FIELD}(?:,{_SQL_FIELD})*')
              THEN list_transform(regexp_extract_all(',' || text, ',({_SQL_FIELD})', 1),
                                  lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)
         END AS fields
  FROM l LEFT JOIN h USING (source_file)
),
c AS (
  SELECT source_file, line_no, fields,
         CASE WHEN NOT good THEN 'bad header' WHEN text = '' THEN 'blank'
              WHEN text = '{HEADER}' THEN 'repeated header' WHEN fields IS NULL THEN 'bad quoting'
              WHEN len(fields) <> 4 THEN 'field count'
              WHEN fields[1] = '' OR fields[2] = '' OR fields[4] = '' THEN 'missing field' END AS reason
  FROM f WHERE NOT (good AND line_no = 1)
)
"""

VALIDATE_TERMINAL_LINES_SQL = _SQL_CLASSIFIED + "SELECT source_file, line_no, reason FROM c WHERE reason IS NOT NULL"

INGEST_TERMINAL_EXPORTS_SQL = _SQL_CLASSIFIED + (
    "SELECT source_file, line_no, fields[1] AS customer_id, fields[2] AS event, fields[3] AS value, "
    "fields[4] AS time FROM c WHERE reason IS NULL"
)

_SQL_SEMICOLON_FIELD = _SQL_FIELD.replace("[^,", "[^;")


def _sql_split(text: str, separator: str, field: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{field}(?:{separator}{field})*')
        THEN list_transform(regexp_extract_all('{separator}' || {text}, '{separator}({field})', 1),
                            lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END"""


def _sql_four_fields(text: str) -> str:
    comma, semicolon = _sql_split(text, ",", _SQL_FIELD), _sql_split(text, ";", _SQL_SEMICOLON_FIELD)
    return f"CASE WHEN len({comma}) = 4 THEN {comma} WHEN len({semicolon}) = 4 THEN {semicolon} END"


# The records of rejected files, each read in both column orders before one is chosen per file.
RECOVER_TERMINAL_FILES_SQL = f"""
WITH l AS (SELECT source_file, line_no, regexp_replace(line, '\\r$', '') AS text FROM event_lines),
heads AS (SELECT source_file, text AS header, {_sql_four_fields("ltrim(text, chr(65279))")} AS names FROM l WHERE line_no = 1),
orders AS (
  SELECT source_file, 0 AS named, ['customer_id', 'event', 'value', 'time'] AS names FROM (SELECT DISTINCT source_file FROM l)
  UNION ALL SELECT source_file, 1, names FROM heads WHERE list_sort(names) = ['customer_id', 'event', 'time', 'value']
),
f AS (
  SELECT source_file, line_no, {_sql_four_fields("text")} AS fields FROM l
  WHERE NOT contains(text, 'customer_id')
    AND source_file NOT IN (SELECT source_file FROM heads WHERE header = '{HEADER}')
),
r AS (
  SELECT source_file, line_no, named,
         fields[list_position(names, 'customer_id')] AS customer_id, fields[list_position(names, 'event')] AS event,
         fields[list_position(names, 'value')] AS value, fields[list_position(names, 'time')] AS time
  FROM f JOIN orders USING (source_file) WHERE fields IS NOT NULL
),
chosen AS (
  SELECT source_file, arg_max(named, 2 * fits - named) AS named
  FROM (SELECT source_file, named,
               count(*) FILTER (WHERE event IN ('offer received', 'offer viewed', 'offer completed', 'transaction')
                                  AND isfinite(TRY_CAST(trim(time) AS DOUBLE)) AND starts_with(value, '{{')) AS fits
        FROM r GROUP BY source_file, named)
  GROUP BY source_file
)
SELECT source_file, line_no, customer_id, event, value, time FROM r JOIN chosen USING (source_file, named)
WHERE customer_id <> '' AND event <> '' AND time <> ''
"""
