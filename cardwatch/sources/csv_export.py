"""The producer's CSV exports: physical lines to records, and records to JSON.

Exports are stored line by line (file_name, line_no, line). A quoted field may
hold a line break, so a record can span several lines. A line ends a record
when the number of double quotes from the start of the file through that line is
even; lines are range-partitioned on (file, line), so one huge file is still
spread over many tasks. Records are parsed with Spark's CSV parser and matched
to the file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cardwatch import schema
from cardwatch.operators.ordered import range_labelled
from cardwatch.session import materialize

_CSV_OPTIONS = {"escape": '"', "quote": '"', "nullValue": "\u0000", "mode": "PERMISSIVE"}


def _quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def _field_count(record: Column) -> Column:
    """Fields in a CSV record: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(record, r'"[^"]*"?', "")
    return F.size(F.split(unquoted, ",", -1))


def with_cells(df: DataFrame, text: str, out: str, width: int) -> DataFrame:
    """Add `out`, the first `width` cells of CSV record `text` as an array: unquoted
    empty cells are '' and cells past the end of a short record are NULL.

    The record is parsed once per row by a generator, which Catalyst does not
    inline into the per-cell expressions below.
    """
    record = F.col(text)
    fields = ", ".join(f"c{i} string" for i in range(width))
    parsed = df.select("*", F.inline(F.array(F.struct(
        F.from_csv(record, fields, _CSV_OPTIONS).alias("_p"),
        _field_count(record).alias("_n"),
    ))))
    cells = F.array(*[
        F.when(F.lit(i) < F.col("_n"), F.coalesce(F.col("_p")[f"c{i}"], F.lit(""))) for i in range(width)
    ])
    return parsed.withColumn(out, cells).drop("_p", "_n")


def assemble_records(lines: DataFrame) -> DataFrame:
    """One row per CSV record: file_name, record (0 is the header line) and text.

    One range-partitioned pass over the lines. Whether a line ends a record
    depends on the quote parity carried in from earlier partitions of its file,
    so each partition counts record ends under both possible carries; a table
    with one row per (partition, file) then resolves the real carries in file
    order. Only lines of records that span several lines are grouped (a small
    shuffle); single-line records need no grouping.
    """
    # Copies of a line share (file, line), so each is in one partition with its copies.
    ranged = (
        range_labelled(lines, "file_name", "line_no")
        .dropDuplicates(["file_name", "line_no", "_pid"])
        .withColumn("_odd", (_quote_count(F.col("line")) % 2).cast("int"))
    )
    run = Window.partitionBy("_pid", "file_name").orderBy("line_no")
    upto = run.rowsBetween(Window.unboundedPreceding, 0)
    before = run.rowsBetween(Window.unboundedPreceding, -1)
    # Local quote parity through this line; the line ends a record when the
    # parity carried in plus this one is even: e0 with an even carry, e1 with an odd one.
    local = ranged.withColumn("_par", (F.sum("_odd").over(upto) % 2).cast("int"))
    local = local.withColumns({"_e0": (F.col("_par") == 0).cast("int"), "_e1": (F.col("_par") == 1).cast("int")})
    local = local.withColumns({
        "_b0": F.coalesce(F.sum("_e0").over(before), F.lit(0)),
        "_b1": F.coalesce(F.sum("_e1").over(before), F.lit(0)),
    })
    runs = ranged.groupBy("_pid", "file_name").agg(
        (F.sum("_odd") % 2).cast("int").alias("_rpar"), F.count(F.lit(1)).alias("_rows"),
    )
    # Ends per run under each carry need the run's own parity pattern: counted locally.
    run_ends = local.groupBy("_pid", "file_name").agg(F.sum("_e0").alias("_n0"), F.sum("_e1").alias("_n1"))
    in_file = Window.partitionBy("file_name").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carries = runs.join(run_ends, ["_pid", "file_name"]).withColumn(
        "_cpar", (F.coalesce(F.sum("_rpar").over(in_file), F.lit(0)) % 2).cast("int"))
    carries = carries.withColumn("_nact", F.when(F.col("_cpar") == 0, F.col("_n0")).otherwise(F.col("_n1")))
    carries = carries.withColumn("_cends", F.coalesce(F.sum("_nact").over(in_file), F.lit(0))).select(
        "_pid", "file_name", "_cpar", "_cends")
    rows = local.join(carries, ["_pid", "file_name"])
    even_carry = F.col("_cpar") == 0
    record = F.col("_cends") + F.when(even_carry, F.col("_b0")).otherwise(F.col("_b1"))
    parity_through = (F.col("_cpar") + F.col("_par")) % 2
    single = (F.col("_odd") == 0) & (parity_through == 0)
    numbered = rows.select("file_name", "line_no", "line", record.alias("record"), single.alias("_single"))
    whole = numbered.where("_single").select("file_name", "record", F.col("line").alias("text"))
    pieces = numbered.where(~F.col("_single")).groupBy("file_name", "record").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
    joined = pieces.select("file_name", "record", F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("text"))
    return whole.unionByName(joined)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The physical lines of all files below `folder`: file_name (path below it), line_no
    and line.

    Files are read in splits by many tasks, however large they are. A line's number is the
    place in bytes where its split starts plus its number in the split: it grows with the
    line's place in the file, but leaves gaps.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.toUri().getPath().rstrip("/")
    # Paths are percent-encoded, with a plus sign as it is.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.substring(full, F.locate(f"{root}/", full) + len(root) + 1, F.length(full))
    lines = materialize(
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder).select(
            name.alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"),
        ),
        "csv_lines",
    )
    splits = lines.groupBy("file_name", "split").agg(F.min("row").alias("first"))
    return lines.join(splits, ["file_name", "split"]).select(
        "file_name", (F.col("split") + F.col("row") - F.col("first")).alias("line_no"), "line"
    )


def parse_source_csv(lines: DataFrame) -> DataFrame:
    """Records of CSV export lines: file_name, record_no (1-based data record number
    within the file, the header excluded) and the 52 source fields as text.

    Cells are matched to the file's own header by name; a header the file lacks
    gives NULL. Blank records are skipped.
    """
    records = materialize(assemble_records(lines), "csv_records")
    first = records.where(F.col("record") == 0)
    # As many cells as the widest header names.
    width = first.agg(F.max(_field_count(F.col("text")))).first()[0] or 1
    headers = with_cells(first, "text", "_header", width).select("file_name", "_header")
    data = with_cells(records.where((F.col("record") > 0) & (F.col("text") != "")), "text", "_cells", width)
    joined = data.join(headers, "file_name", "left")
    cols = [
        F.get(F.col("_cells"), F.array_position(F.col("_header"), F.lit(h)).cast("int") - 1).alias(h)
        for h in schema.SOURCE_HEADERS
    ]
    return joined.select("file_name", F.col("record").alias("record_no"), *cols)


def encode_json_records(records: DataFrame, headers: list[str] = schema.SOURCE_HEADERS) -> DataFrame:
    """Each record as one JSON object of header to cell text; NULL cells are omitted."""
    value = F.to_json(F.struct(*[F.col(f"`{h}`") for h in headers]))
    return records.select("file_name", "record_no", value.alias("value"))


def read_raw_csv(spark: SparkSession, path: str, headers: list[str] = schema.SOURCE_HEADERS) -> DataFrame:
    """Headed CSV files with every cell as text and an empty cell as ''."""
    string_schema = T.StructType([T.StructField(h, T.StringType()) for h in headers])
    df = (
        spark.read.schema(string_schema)
        .options(header="true", escape='"', quote='"', multiLine="true", enforceSchema="false")
        .csv(path)
    )
    return df.fillna("")
