import datetime as dt
import os

from marketlens.streaming import mail_streams as ms

EVENTS = ("engagement_id bigint, send_id bigint, subscriber_id bigint, opened int, clicked int, "
          "open_datetime timestamp_ntz, click_datetime timestamp_ntz")


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_copies_across_files_and_restart_count_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    t = dt.datetime(2026, 1, 5, 10, 0)
    land(spark, landing, "part1", [(1, 1, 10, 1, 0, t, None), (2, 1, 11, 0, 0, None, None)])
    land(spark, landing, "part2", [(1, 1, 10, 1, 0, t, None), (3, 2, 10, 1, 1, t, t)])

    def run():
        src = ms.read_landing(spark, landing, "*.parquet")
        ms.run_change_log(ms.send_funnel_updates(src), os.path.join(out, "funnel"), os.path.join(out, "ckpt"))
        return {r.send_id: (r.emails_sent, r.opens, r.clicks)
                for r in ms.current_state(spark, os.path.join(out, "funnel"), ["send_id"],
                                          ["emails_sent", "opens", "clicks", "last_open_at"]).collect()}

    # Both files are read from the nested folders of the landing area.
    first = run()
    assert first == {1: (2, 1, 0), 2: (1, 1, 1)}
    # A restart with nothing new changes nothing; a late copy and a new row arrive next.
    assert run() == first
    land(spark, landing, "part3", [(2, 1, 11, 0, 0, None, None), (4, 2, 12, 0, 0, None, None)])
    assert run() == {1: (2, 1, 0), 2: (2, 1, 1)}


def test_dedup_landing(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, "a", [(1, 1, 10, 0, 0, None, None), (1, 1, 10, 0, 0, None, None)])
    land(spark, landing, "b", [(1, 1, 10, 0, 0, None, None), (2, 1, 11, 0, 0, None, None)])
    target = str(tmp_path / "landed")
    ms.land_deduplicated(ms.read_landing(spark, landing, "*.parquet"), target, str(tmp_path / "ckpt"))
    assert sorted(r.engagement_id for r in spark.read.parquet(target).collect()) == [1, 2]


def test_compaction_keeps_the_state(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    t = dt.datetime(2026, 1, 5, 10, 0)
    values = ["last_activity_at", "qualifying_rows"]

    def run(compact_every):
        src = ms.read_landing(spark, landing, "*.parquet")
        ms.run_change_log(ms.last_activity_updates(src), os.path.join(out, "s"), os.path.join(out, "ckpt"),
                          ["subscriber_id"], values, compact_every=compact_every)
        return {r.subscriber_id: (r.last_activity_at, r.qualifying_rows)
                for r in ms.current_state(spark, os.path.join(out, "s"), ["subscriber_id"], values).collect()}

    land(spark, landing, "p1", [(1, 1, 10, 1, 0, t, None), (2, 1, 11, 1, 0, t, None)])
    land(spark, landing, "p2", [(3, 2, 10, 1, 0, t + dt.timedelta(days=1), None)])
    before = run(compact_every=0)
    assert os.path.isdir(os.path.join(out, "s", "snapshots"))
    assert before == {10: (t + dt.timedelta(days=1), 2), 11: (t, 1)}
    land(spark, landing, "p3", [(4, 3, 11, 0, 1, t + dt.timedelta(days=3), None), (3, 2, 10, 1, 0, t, None)])
    assert run(compact_every=100) == {10: (t + dt.timedelta(days=1), 2), 11: (t + dt.timedelta(days=3), 2)}


def test_many_small_files_are_one_batch(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for n in range(3):
        spark.createDataFrame([(i, 1, i, 0, 0, None, None) for i in range(7 * n, 7 * n + 7)], EVENTS).repartition(7).write.parquet(f"{landing}/{n}")
    ms.run_change_log(ms.send_funnel_updates(ms.read_landing(spark, landing)), out, str(tmp_path / "ckpt"))
    assert [f for f in os.listdir(f"{out}/changes") if f.startswith("batch_id")] == ["batch_id=0"]
    assert ms.current_state(spark, out, ["send_id"], ["emails_sent"]).first().emails_sent == 21
