"""Parsing a headerless six-column training CSV that arrives as one record per row.

Each record is ``label,id,date,query,user,text``; a field may be wrapped in
double quotes, with inner quotes doubled, and a quoted field may hold commas and
line feeds. The parse is a fixed regular expression evaluated by the JVM, so
the schema is explicit (nothing is inferred) and each record is checked on its
own: records with the wrong number of fields, a label that is not an integer or
an id that is not an unsigned integer go to a quarantine with their reasons
instead of failing the job or shifting columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.envelope import parse_int, parse_unsigned_long

CORPUS_COLUMNS = ["label", "id", "date", "query", "user", "text"]
CORPUS_SCHEMA = "label INT, id BIGINT, date STRING, query STRING, user STRING, text STRING"

# One field: quoted with doubled inner quotes, or unquoted without commas or quotes. Possessive
# quantifiers keep the match from backtracking, so fields may hold any number of quotes.
FIELD = r'("(?:[^"]|"")*+"|[^,"]*+)'
RECORD = "^" + ",".join([FIELD] * len(CORPUS_COLUMNS)) + r"\z"
BYTE_ORDER_MARK = "\ufeff"


# Stands for a field without quotes or characters, which means null; a quoted empty field is an empty text.
NULL_MARK = "\x00null\x00"


def quoted_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of CSV files whose quoted fields may hold line feeds, one ``record`` each.

    Files are read line by line, in as many pieces as their size asks for. A
    line feed ends a record if an even number of quotes lies ahead of it in its
    file. Quotes are counted per piece first; their running totals then tell
    each piece whether it starts within a field. Most lines are whole records;
    only the others are put together again.
    """
    value = F.col("value")
    lines = spark.read.text(folder, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("place"),
        ((F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))) % 2).alias("odd"))

    def before(*order: str) -> Column:
        return F.coalesce(F.sum("odd").over(Window.partitionBy(*order[:-1]).orderBy(order[-1]).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))

    pieces = lines.groupBy("file", "piece").agg(F.sum("odd").alias("odd")).select("file", "piece", before("file", "piece").alias("earlier"))
    # Lines with an odd number of quotes open and close records in turn, so half their number ahead of a line names its record.
    counted = lines.withColumn("here", before("file", "piece", "place")).join(pieces, ["file", "piece"]).withColumn(
        "ahead", F.col("earlier") + F.col("here"))
    whole = (F.col("ahead") % 2 == 0) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("piece", "place", "value")))
    joined = counted.where(~whole).groupBy("file", F.expr("ahead div 2")).agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record"))
    return counted.where(whole & (value != "")).select(value.alias("record")).union(joined.select("record"))


def read_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """The training corpus from headerless UTF-8 CSV files: ``label, id, date, query, user, text``.

    Inner quotes are doubled, records end in a line feed, and quoted fields may
    hold line breaks. Values are taken as written. Large files are read by many tasks.
    """
    options = {"quote": '"', "escape": '"', "lineSep": "\n", "nullValue": NULL_MARK, "emptyValue": "", "mode": "FAILFAST"}
    record = F.regexp_replace("record", "^" + BYTE_ORDER_MARK, "")
    return quoted_records(spark, folder).select(F.from_csv(record, CORPUS_SCHEMA, options).alias("r")).select("r.*")


def read_word_file(spark: SparkSession, path: str) -> DataFrame:
    """A UTF-8 text file with one word on each line, as ``word``."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "word")


def unquote(field: Column) -> Column:
    """The field's value: quotes removed and doubled inner quotes undone."""
    return F.when(
        field.startswith('"'),
        F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"'),
    ).otherwise(field)


def check_csv_records(lines: DataFrame, line_col: str = "line", key_col: str = "line_no") -> DataFrame:
    """Every non-empty record parsed: ``key, line, label, id, date, query, user, text, reasons``.

    ``reasons`` is empty for a valid record; fields of an invalid record are
    whatever could be read and must not be trusted.
    """
    return _checked(lines, line_col, key_col)


def parse_csv_records(lines: DataFrame, line_col: str = "line", key_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Split raw CSV records into a typed corpus and a quarantine.

    A leading byte-order mark and one trailing carriage return are ignored and
    empty records are skipped. Returns ``(typed, quarantined)``: typed rows are
    ``key, label, id, date, query, user, text``; quarantined rows keep the key,
    the record and a non-empty ``reasons`` array (``field_count``,
    ``bad_label``, ``bad_id``).
    """
    checked = _checked(lines, line_col, key_col)
    typed = checked.where(F.size("reasons") == 0).select(key_col, *CORPUS_COLUMNS)
    quarantined = checked.where(F.size("reasons") > 0).select(key_col, "line", "reasons")
    return typed, quarantined


def _checked(lines: DataFrame, line_col: str, key_col: str) -> DataFrame:
    raw = F.col(line_col)
    record = F.regexp_replace(F.regexp_replace(raw, "^" + BYTE_ORDER_MARK, ""), "\\r\\z", "")
    staged = lines.select(F.col(key_col), raw.alias("line"), record.alias("record")).where(F.col("record") != "")

    shaped = F.col("record").rlike(RECORD)
    fields = {name: unquote(F.regexp_extract("record", RECORD, i + 1)) for i, name in enumerate(CORPUS_COLUMNS)}
    label_text = fields["label"]
    label = F.when(label_text == "", F.lit(None).cast("int")).otherwise(parse_int(label_text))
    id_ = parse_unsigned_long(fields["id"])
    bad_label = shaped & (label_text != "") & label.isNull()
    bad_id = shaped & id_.isNull()
    reasons = F.filter(
        F.array(
            F.when(~shaped, F.lit("field_count")),
            F.when(bad_label, F.lit("bad_label")),
            F.when(bad_id, F.lit("bad_id")),
        ),
        lambda r: r.isNotNull(),
    )
    checked = staged.select(
        key_col,
        "line",
        label.alias("label"),
        id_.alias("id"),
        fields["date"].alias("date"),
        fields["query"].alias("query"),
        fields["user"].alias("user"),
        fields["text"].alias("text"),
        reasons.alias("reasons"),
    )
    return checked
