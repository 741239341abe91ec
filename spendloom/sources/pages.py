"""Parse landed objects into wide records, and serialize records back to JSON.

A page file is *readable* if its whole body is one JSON array of objects; these are its records. All transformations
here work row by row, so they support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.json_text import (
    has_only_text_fields,
    is_string,
    parse_object_array,
    quote_numbers,
)
from spendloom.functions.object_keys import (
    PAGE_FOLDER,
    is_page_file,
    parse_start_offset,
)
from spendloom.functions.once import with_pushdown_barrier
from spendloom.schema import ALL_FIELDS, CELLS, SOURCE_FIELD_NAMES, Field, source_names
from spendloom.sources.tables import read_table


def filter_page_files(objects: DataFrame, folder: str = PAGE_FOLDER) -> DataFrame:
    """Filter objects to page files, including unreadable ones."""
    return objects.filter(is_page_file(F.col("object_key"), folder))


def read_page_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the page files from the ``landed_files`` table."""
    return filter_page_files(read_table(spark, tables_dir, "landed_files"))


def parse_record_maps(body: Column) -> Column:
    """Parse a page's records into string maps, including undeclared fields; null if the page is unreadable."""
    return parse_object_array(quote_numbers(body), "map<string,string>")


def field_names(body: Column) -> Column:
    """Return the field names of each record in a page; null if the page is unreadable."""
    return F.transform(parse_object_array(body, "map<string,string>"), F.map_keys)


def record_shapes(body: Column) -> Column:
    """Return each record's field names (``fields``) and those with non-string, non-null values (``typed``)."""

    def build_shape(fields: Column, typed_fields: Column) -> Column:
        return F.struct(fields.alias("fields"), typed_fields.alias("typed"))

    def is_typed(field: Column) -> Column:
        return ~is_string(field["value"]) & ~F.is_variant_null(field["value"])

    def infer_shape(record: Column) -> Column:
        return build_shape(
            F.map_keys(record), F.filter(F.map_entries(record), is_typed)["key"]
        )

    string_only_shapes = F.transform(
        field_names(body),
        lambda fields: build_shape(fields, F.array().cast("array<string>")),
    )
    inferred_shapes = F.transform(
        parse_object_array(body, "map<string,variant>"), infer_shape
    )
    return F.when(has_only_text_fields(body), string_only_shapes).otherwise(
        inferred_shapes
    )


def with_record_count(pages: DataFrame) -> DataFrame:
    """Add each page's ``record_count``, null if it is unreadable. Validates syntax without decoding field values."""
    count = F.array_size(parse_object_array(F.col("body"), "struct<>"))
    return pages.withColumn("record_count", with_pushdown_barrier(count.cast("bigint")))


def _record_schema(fields: Sequence[Field]) -> str:
    return "struct<" + ",".join(f"{name}:string" for name in source_names(fields)) + ">"


def _parse_records(body: Column, fields: Sequence[Field]) -> Column:
    return parse_object_array(quote_numbers(body), _record_schema(fields))


def _flatten_record(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Flatten the ``record`` struct into top-level columns with lowercase names."""
    renamed = df.withColumn(
        "record", F.col("record").cast(_record_schema(fields).lower())
    )
    return renamed.selectExpr("* EXCEPT (record)", "record.*")


def indexed_records(
    pages: DataFrame, *passthrough_cols: str, fields: Sequence[Field] = ALL_FIELDS
) -> DataFrame:
    """Explode readable pages into one row per record: ``passthrough_cols``, ``record_index`` and the record's fields.

    The schema is declared by ``fields`` and never inferred. Field names must match exactly. Missing fields are null,
    and undeclared fields are dropped.
    """
    records = F.posexplode(_parse_records(F.col("body"), fields)).alias(
        "record_index", "record"
    )
    return _flatten_record(pages.select(*passthrough_cols, records), fields)


def wide_records_outer(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Like ``wide_records``, but emit one row of null fields for a page without records, so it can be accounted for.

    ``is_record`` is false for such a row, and ``is_readable`` distinguishes an empty page from a malformed one.
    """
    records = F.coalesce(
        _parse_records(F.col("body"), ALL_FIELDS), F.array(F.lit(None))
    )
    exploded = pages.select(
        *passthrough_cols, F.posexplode_outer(records).alias("place", "record")
    )
    flags = [
        "record IS NOT NULL AS is_record",
        "record IS NOT NULL OR place IS NULL AS is_readable",
    ]
    return _flatten_record(
        exploded.selectExpr(*passthrough_cols, *flags, "record"), ALL_FIELDS
    )


def wide_records(
    pages: DataFrame, *passthrough_cols: str, fields: Sequence[Field] = ALL_FIELDS
) -> DataFrame:
    """Return ``indexed_records`` without the ``record_index`` column."""
    return indexed_records(pages, *passthrough_cols, fields=fields).drop("record_index")


def with_start_offset(pages: DataFrame) -> DataFrame:
    """Add ``start_offset`` parsed from the file name, dropping pages whose name has no offset range."""
    return pages.withColumn(
        "start_offset", parse_start_offset(F.col("object_key"))
    ).filter("start_offset IS NOT NULL")


def delivered_offsets(pages: DataFrame) -> DataFrame:
    """Return the ``row_offset`` of each row of ``records_with_offsets``, without decoding field values."""
    non_empty_pages = with_record_count(with_start_offset(pages)).filter(
        "record_count > 0"
    )
    # Repartition first: Spark sizes tasks by the input pages, but each page explodes into up to a thousand rows.
    repartitioned = non_empty_pages.repartition(
        pages.sparkSession.sparkContext.defaultParallelism, "object_key"
    )
    return repartitioned.selectExpr(
        "explode(sequence(start_offset, start_offset + record_count - 1)) AS row_offset"
    )


def records_with_offsets(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode readable pages named with an offset range into ``row_offset``, ``passthrough_cols`` and record fields."""
    records = indexed_records(
        with_start_offset(pages), "start_offset", *passthrough_cols
    )
    return records.selectExpr(
        "start_offset + record_index AS row_offset",
        "* EXCEPT (start_offset, record_index)",
    )


def record_to_json() -> Column:
    """Serialize a wide record to a JSON object with the source field names, including null fields."""
    record = (
        "struct("
        + ", ".join(
            f"{column} AS {name}" for column, name in zip(CELLS, SOURCE_FIELD_NAMES)
        )
        + ")"
    )
    return F.to_json(F.expr(record), {"ignoreNullFields": "false"})
