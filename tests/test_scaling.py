"""What queries send between tasks and store doesn't grow faster than their input."""

from __future__ import annotations

import os
import re
from pathlib import Path

from pyspark.sql import functions as F

from pricestats import jobs
from pricestats.operators import aggregate, quality, review
from pricestats.session import materialise
from pricestats.streaming import cells as streaming_cells, landing

SCHEMA = ("row_id long, module string, period date, muni_code string, source string, informant string, cpc string, article string, "
          "brand string, registry string, unit_spec string, characteristic string, price decimal(18,4), loaded_at timestamp")


def made_up_quotes(spark):
    """Quotes made up for the test: equal ones, and ones whose parts differ only in where a null stands."""
    parts = [("a", None, "b"), (None, "a", "b"), ("a", "b", None), ("ab", None, None), (None, None, None), ("a", None, "b"), (None, None, None)]
    rows = [(i, "m", None, "00001", *p, "x", None, None, None, None, 1, None) for i, p in enumerate(parts)]
    columns = [f.split()[0] for f in SCHEMA.split(", ")]
    df = spark.createDataFrame([(r[0], *map(lambda v: None if v is None else str(v), r[1:])) for r in rows], ", ".join(["row_id long", *[f"{c} string" for c in columns[1:]]]))
    return df.select(*[F.col(f.split()[0]).cast(f.split()[1]).alias(f.split()[0]) for f in re.split(r", (?=[a-z_]+ )", SCHEMA)])


def test_kept_quotes_are_told_apart_without_carrying_their_texts(spark):
    quotes = made_up_quotes(spark)
    kept = quality.kept_quotes(quotes, ["row_id", "module", "price"])
    assert sorted(r.row_id for r in kept.collect()) == sorted(r.row_id for r in quality.kept_quotes(quotes).collect()) == [0, 1, 2, 3, 4]
    marked = {r.row_id: (r.kept_row_id, r.is_duplicate) for r in quality.mark_duplicates(quotes).collect()}
    assert marked == {i: (i, False) for i in range(5)} | {5: (0, True), 6: (4, True)}
    exchanged = [line for line in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert exchanged and not any("article#" in line for line in exchanged)


def test_duplicates_are_found_without_their_texts(spark):
    repeated = quality.repeated_rows(made_up_quotes(spark))
    assert sorted(map(tuple, repeated.collect())) == [(5, 0), (6, 4)]
    sent = [line for line in repeated._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line or "Join" in line]
    assert sent and not any("article#" in line for line in sent)


def exchanges(df):
    """What rows are dealt out by, once for each exchange of the plan."""
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", df._jdf.queryExecution().executedPlan().toString())


def test_quotes_are_dealt_out_once_for_cells_and_names_are_not(spark, smallest_dir):
    flow = jobs._flow(spark, smallest_dir).storing("kept")
    cells = aggregate.cell_averages(flow.kept, flow.modules, flow.municipalities.select("muni_code", *aggregate.GEO_COLUMNS))
    assert len(exchanges(cells)) == 1
    plan = spark._jvm.PythonSQLUtils.explainString(flow.with_previous._jdf.queryExecution(), "formatted")
    sent = [columns for columns in re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*?)\]\n", plan) if "n_quotes#" in columns]
    assert sent and not any("muni_name#" in columns for columns in sent)


def test_price_bands_store_only_the_columns_they_compare(spark, smallest_dir):
    files = jobs.price_band_flags(spark, smallest_dir).inputFiles()
    stored = {c for f in files for c in spark.read.parquet(f).columns}
    assert "price" in stored and not {"pack", "article_key", "dept_name"} & stored


def test_quotes_are_cleaned_once_for_all_steps_of_a_query(spark, smallest_dir):
    for job in (jobs.deduplicate_quotes, jobs.four_period_review):
        assert not any("price_quotes" in f for f in job(spark, smallest_dir).inputFiles())


def test_cleaning_is_compiled(spark, smallest_dir):
    """The JVM interprets methods of more than 8000 bytes."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        clean = jobs.clean_quotes(spark, smallest_dir)
        code = spark._jvm.PythonSQLUtils.explainString(clean._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000


def test_a_small_stored_table_is_sent_to_the_large_one(spark):
    large = spark.range(50_000_000).withColumn("k", F.col("id") % 5)
    few = materialise(large.groupBy("k").agg(F.max("id").alias("top")))
    assert "BroadcastHashJoin" in large.join(few, "k")._jdf.queryExecution().sparkPlan().toString()


def test_last_known_prices_deal_out_quotes_once(spark):
    quotes = made_up_quotes(spark)
    monthly = spark.createDataFrame([], "module string, series_id string, price_month date, price double")
    found = review.last_known_prices(quotes, quotes, monthly, [*quality.DUPLICATE_KEY, "row_id"])
    assert len(exchanges(quality.kept_quotes(found, ["row_id", "module", "series_id", "ref_price"]))) == 1


def test_arrivals_are_written_in_one_pass_and_read_in_order(spark, tmp_path):
    raw = spark.range(400).select(F.col("id").alias("row_id"), F.timestamp_seconds(F.col("id") * 37 % 400).alias("loaded_at")).repartition(3)
    folders = landing.stage_arrivals(raw, str(tmp_path / "landing"), 4)
    files = sorted((f for d in folders for f in Path(d.removeprefix("file:")).glob("*.parquet")), key=lambda f: f.stat().st_mtime)
    assert len({re.match(r"part-\d+-([0-9a-f-]{36})", f.name)[1] for f in files}) == 1
    assert [f.parent.name for f in files] == sorted(f.parent.name for f in files) and len(folders) == 4
    spans = [spark.read.parquet(d).agg(F.min("loaded_at"), F.max("loaded_at"), F.count("*")).first() for d in folders]
    assert sum(n for _, _, n in spans) == 400 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert len(landing.stage_arrivals(raw.limit(0), str(tmp_path / "none"), 4)) == 1


def test_more_files_make_no_more_batches(spark, smallest_dir, tmp_path):
    base = tmp_path / "tables"
    base.mkdir()
    for name in os.listdir(smallest_dir):
        if name != "price_quotes.parquet":
            (base / name).symlink_to(f"{smallest_dir}/{name}")
    spark.read.parquet(f"{smallest_dir}/price_quotes.parquet").repartition(24).write.parquet(f"{base}/price_quotes.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", "64m")
    try:
        t, root, stream = jobs._replay(spark, str(base), "stream-batches", 2)
        counts = streaming_cells.streaming_reasons(stream, t.survey_modules, t.municipalities, t.group_catalog, t.product_catalog)
        streaming_cells.run_to_table(spark, counts, f"{root}/reasons", f"{root}/checkpoint")
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    batches = [f for f in os.listdir(f"{root}/checkpoint/commits".removeprefix("file:")) if f.isdigit()]
    assert 1 <= len(batches) <= 3
