from pyspark.sql import functions as F

from marketlens.operators.joins import entity_totals, without_activity
from marketlens.operators.ranking import bottom_k, first_examples, rank_desc, top_k
from marketlens.operators.rows import deal_out, keep_first, rename_columns, slice_by
from marketlens.operators.windows import pct_change_previous, running_total


def test_keep_first_with_a_hot_key(spark):
    # One key holds a third of the rows; the first by order must still win.
    rows = [(0, 3000 - i, f"v{i}") for i in range(1000)] + [(k, k, f"w{k}") for k in range(1, 2001)]
    df = spark.createDataFrame(rows, "k int, o int, v string").repartition(7)
    got = {r.k: r.v for r in keep_first(df, ["k"], ["o"]).collect()}
    assert len(got) == 2001 and got[0] == "v999" and got[5] == "w5"


def test_first_examples_by_first_appearance(spark):
    rows = [("c", "b", 5), ("c", "a", 3), ("c", "b", 1), ("c", "d", 9), ("c", "e", 7), ("c", "f", 8), ("c", "g", 2),
            ("x", "z", 4)]
    df = spark.createDataFrame(rows, "g string, v string, pos int").repartition(3)
    got = {r.g: r.examples for r in first_examples(df, "g", "v", ["pos"], k=5).collect()}
    assert got == {"c": ["b", "g", "a", "e", "f"], "x": ["z"]}


def test_competition_rank(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 10.0), ("c", 9.0), ("d", None)], "n string, m double")
    got = {r.n: r.r for r in rank_desc(df, "m", "r").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_top_and_bottom_k(spark):
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(10)], "id int, m double")
    order = [F.col("m").desc(), F.col("id").asc()]
    rev = [F.col("m").asc(), F.col("id").desc()]
    top = [(r.position, r.id) for r in top_k(df, order, 3).orderBy("position").collect()]
    bottom = [(r.position, r.id) for r in bottom_k(df, order, rev, 3).orderBy("position").collect()]
    assert top == [(1, 3), (2, 7), (3, 2)]
    assert bottom == [(1, 0), (2, 4), (3, 8)]


def test_running_total_and_change(spark):
    df = spark.createDataFrame([("2025-01", 100.0), ("2025-03", 0.0), ("2025-04", 50.0)], "m string, v double")
    rt = [r.t for r in running_total(df, "v", "m", "t").orderBy("m").collect()]
    ch = [r.c for r in pct_change_previous(df, "v", "m", "c").orderBy("m").collect()]
    assert rt == [100.0, 100.0, 150.0] and ch == [None, -1.0, None]
    two = df.withColumn("g", F.lit("a")).union(spark.createDataFrame([("2025-01", 4.0, "b"), ("2025-02", 5.0, "b")], "m string, v double, g string"))
    by_group = pct_change_previous(two, "v", "m", "c", ["g"]).where("g = 'b'").orderBy("m").collect()
    assert [r.c for r in by_group] == [None, 0.25]


def test_renames_the_columns_that_exist(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, `b.c` int, d int")
    assert rename_columns(df, {"b.c": "x", "absent": "y", "a": "z"}).collect() == [(2, 1)]


def test_entity_totals_and_anti_join(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    fact = spark.createDataFrame([(1, 5), (1, 7), (3, 1)], "id int, x int")
    got = {r.id: (r.n, r.s) for r in entity_totals(dim, fact, "id", {"n": F.count(F.lit(1)), "s": F.sum("x")}).collect()}
    assert got == {1: (2, 12), 2: (0, 0)}
    assert [r.id for r in without_activity(dim, fact, "id").collect()] == [2]


def test_slicers(spark):
    df = spark.createDataFrame([("CA", "A"), ("TX", "B"), ("NY", "A")], "s string, t string")
    assert slice_by(df, {}).count() == 3
    assert slice_by(df, {"s": ["CA", "TX"], "t": ["A"]}).count() == 1
    assert slice_by(df, {"s": []}).count() == 3


def test_run_pack_records_failures_and_keeps_order(spark, tmp_path):
    from marketlens.plans.reports import any_failed, run_pack

    def boom():
        raise ValueError("no such table")

    status = run_pack(spark, [("b_ok", lambda: spark.range(3)), ("a_bad", boom), ("c_ok", lambda: spark.range(1))],
                      str(tmp_path / "out"))
    rows = [(r.analysis, r.status, r.result_rows) for r in status.collect()]
    assert rows == [("b_ok", "ok", 3), ("a_bad", "failed", None), ("c_ok", "ok", 1)]
    assert any_failed(status)
    assert spark.read.parquet(str(tmp_path / "out" / "b_ok")).count() == 3


def test_user_sql_files_run_over_views(spark, tmp_path):
    from marketlens.plans.reports import run_sql_files
    (tmp_path / "q").mkdir()
    (tmp_path / "q" / "by_kind.sql").write_text("SELECT kind, count(*) AS n FROM things GROUP BY kind")
    (tmp_path / "q" / "broken.sql").write_text("SELECT nope FROM things")
    things = spark.createDataFrame([("a",), ("a",), ("b",)], "kind string")
    files = [str(tmp_path / "q" / "by_kind.sql"), str(tmp_path / "q" / "broken.sql")]
    status = {r.analysis: (r.status, r.result_rows) for r in
              run_sql_files(spark, {"things": things}, files, str(tmp_path / "out")).collect()}
    assert status == {"broken": ("failed", None), "by_kind": ("ok", 2)}
    assert sorted(r.n for r in spark.read.parquet(str(tmp_path / "out" / "by_kind")).collect()) == [1, 2]


def test_parts_grow_in_number_not_in_size(spark):
    parts = deal_out(spark.range(40_000), ["id"], rows_per_part=100).groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert parts[0] < 200 and parts[1] == 40_000


def test_user_sql_shuffles_long_tables_into_more_parts(spark, tmp_path):
    from marketlens.plans.reports import run_sql_files
    query = tmp_path / "parts.sql"
    query.write_text("SELECT part, count(*) AS n FROM (SELECT spark_partition_id() AS part FROM (SELECT * FROM numbers DISTRIBUTE BY id)) GROUP BY part")
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before, merge = [spark.conf.get(k) for k in keys], "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, False)
    try:
        run_sql_files(spark, {"numbers": spark.range(20_000_000)}, [str(query)], str(tmp_path / "out"))
    finally:
        spark.conf.set(merge, True)
    sizes = [r.n for r in spark.read.parquet(str(tmp_path / "out" / "parts")).collect()]
    assert sum(sizes) == 20_000_000 and max(sizes) < 600_000
    assert [spark.conf.get(k) for k in keys] == before
