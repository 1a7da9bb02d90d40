"""Erasing subjects who withdrew their consent from the sources and from all that is made of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.plans.batch import MERGED_OUTPUT, PASSING_TABLES, SUMMARY_OUTPUT, published_outputs, run_sample_batch_from
from assayflow.plans.extract import DELIVERIES_TABLE, RawTables, read_raw_tables
from assayflow.plans.merge import MERGED_CTE_SQL
from assayflow.plans.summaries import COHORT_SUMMARY_SQL
from assayflow.session import checkpoint_root, fresh_work_dir
from assayflow.sources.files import read_table
from assayflow.sources.paths import remove_own_folder

BITMAP_BITS = 32_768  # of each of Spark's bitmaps
BITS_PER_SAMPLE, MOST_BITS = 32, 1 << 28  # at most 32 MB; beyond some ten million samples, more rows are shuffled


def samples_of(registrations: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The sample_ids registered to any subject_id of ``withdrawn``."""
    return registrations.join(withdrawn.select("subject_id"), "subject_id", "left_semi").where("sample_id is not null").select("sample_id").distinct()


def _place(bits: int) -> Column:
    """The bit that stands for a row's sample_id."""
    return F.pmod(F.xxhash64("sample_id"), F.lit(bits))


def sample_bits(samples: DataFrame, bits: int) -> DataFrame:
    """A set of ``bits`` bits, in bitmaps of BITMAP_BITS, in which those of ``samples`` are set."""
    place = samples.select(_place(bits).alias("place"))
    return place.groupBy(F.floor(F.col("place") / BITMAP_BITS).alias("_part")).agg(
        F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("_bitmap"))


def without_samples(df: DataFrame, samples: DataFrame, set_bits: DataFrame, bits: int) -> DataFrame:
    """All rows but those of ``samples``; rows without a sample_id stay.

    Rows whose bit isn't set in ``set_bits`` (see :func:`sample_bits`) stay where they are; only the others, which are
    those of ``samples`` and few more, are shuffled to be compared with ``samples`` itself.
    """
    place = F.when(F.col("sample_id").isNotNull(), _place(bits))
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(F.col("_place") % BITMAP_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.withColumn("_place", place).withColumn("_part", F.floor(F.col("_place") / BITMAP_BITS)).join(
        F.broadcast(set_bits), "_part", "left")
    is_set = F.coalesce(F.getbit(byte, F.col("_place") % 8) == 1, F.lit(False))
    doubtful = marked.where(is_set).select(df.columns)
    return marked.where(~is_set).select(df.columns).union(doubtful.join(samples, "sample_id", "left_anti").select(df.columns))


def erase_subjects(spark: SparkSession, raw: RawTables, deliveries: DataFrame, withdrawn: DataFrame, names: tuple[str, str, str], out_dir: str) -> None:
    """Write the sources without the withdrawn subjects, and the batch job's outputs made from them, into ``out_dir``.

    ``names`` are the tables that registrations, results and deliveries are written to.  Nothing is read from earlier
    outputs; the owner of the old sources and outputs deletes them once this has returned.
    """
    checkpoint_root(spark)
    samples = samples_of(raw.registrations, withdrawn).checkpoint()
    bits = min(max(BITS_PER_SAMPLE * samples.count(), BITMAP_BITS), MOST_BITS)
    set_bits = sample_bits(samples, bits).checkpoint()
    for name, df in zip(names, (raw.registrations, raw.results, deliveries), strict=True):
        without_samples(df, samples, set_bits, bits).write.parquet(f"{out_dir}/{name}.parquet")
    left = [read_table(spark, out_dir, name) for name in names[:2]]
    run_sample_batch_from(spark, RawTables(raw.projects, *left), f"{out_dir}/batch")


def withdrawn_subject_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the subjects whose id ends in 7, who stand for those that withdrew; returns each table's rows before and after.

    The batch outputs that still hold them are made here for comparison, and deleted again.
    """
    raw, deliveries = read_raw_tables(spark, data_dir, PASSING_TABLES), read_table(spark, data_dir, DELIVERIES_TABLE)
    before_dir, after_dir = fresh_work_dir(spark, "before-erasure"), fresh_work_dir(spark, "after-erasure")
    names = (*PASSING_TABLES[1:], DELIVERIES_TABLE)
    run_sample_batch_from(spark, raw, before_dir)
    erase_subjects(spark, raw, deliveries, raw.registrations.where(F.col("subject_id") % 10 == 7), names, after_dir)

    def rows(source_dir: str, batch_dir: str, name: str) -> DataFrame:
        sources = [read_table(spark, source_dir, n).agg(F.lit(n).alias("table"), F.count(F.lit(1)).alias(name)) for n in names]
        outputs = published_outputs(spark, batch_dir).where(F.col("output").isin(MERGED_OUTPUT, SUMMARY_OUTPUT)).select("output", "rows")
        return sources[0].union(sources[1]).union(sources[2]).union(outputs)

    counted = rows(data_dir, before_dir, "rows_before").join(rows(after_dir, f"{after_dir}/batch", "rows_after"), "table").checkpoint()
    remove_own_folder(spark, before_dir)
    return counted


# --- expected results as DuckDB SQL ---------------------------------------------------

_SOURCES = dict(zip(("projects", "subject_samples", "sample_run_results"), PASSING_TABLES, strict=True))


def _over(sql: str, tables: dict[str, str]) -> str:
    """A statement over the exports, reading ``tables`` in their place."""
    for name, other in tables.items():
        sql = sql.replace(f"FROM {name})", f"FROM {other})")
    return sql


_LEFT = _SOURCES | {"subject_samples": "left_samples", "sample_run_results": "left_results"}
_MERGED_ROWS_SQL = MERGED_CTE_SQL + " SELECT count(*)::BIGINT FROM merged"
_SUMMARY_ROWS_SQL = f"SELECT count(*)::BIGINT FROM ({COHORT_SUMMARY_SQL})"
WITHDRAWN_SUBJECT_ERASURE_SQL = (
    "WITH gone AS (SELECT DISTINCT sample_id FROM passing_subject_samples WHERE subject_id % 10 = 7 AND sample_id IS NOT NULL)"
    + "".join(f", {left} AS (SELECT * FROM {table} t WHERE NOT EXISTS (FROM gone g WHERE g.sample_id = t.sample_id))" for left, table in (
        ("left_samples", "passing_subject_samples"), ("left_results", "passing_run_results"), ("left_deliveries", "result_deliveries")))
    + " " + " UNION ALL ".join(
        [f"SELECT '{table}' AS \"table\", (SELECT count(*) FROM {table})::BIGINT AS rows_before, (SELECT count(*) FROM {left})::BIGINT AS rows_after" for table, left in (
            ("passing_subject_samples", "left_samples"), ("passing_run_results", "left_results"), ("result_deliveries", "left_deliveries"))]
        + [f"SELECT '{name}', ({_over(sql, _SOURCES)}), ({_over(sql, _LEFT)})" for name, sql in (
            ("merged_samples", _MERGED_ROWS_SQL), ("cohort_summary", _SUMMARY_ROWS_SQL))])
)
