import pytest

from marketlens.sources.csv import read_sentinel_csv, read_text_csv, read_typed_csv
from marketlens.sources.sinks import write_csv
from marketlens.sources.text_exports import FILE_ORDER


def write(tmp_path, name, text):
    path = tmp_path / name
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_dialect_bom_quotes_newlines_and_dotted_header(spark, tmp_path):
    text = '﻿order.id,note,price\n1,"says ""hi""",$1\n2,"two\nlines",NA\n3,,N/A\n'
    df = read_text_csv(spark, write(tmp_path, "a.csv", text), multi_line=True)
    rows = [tuple(r[c] for c in ("order.id", "note", "price")) for r in df.orderBy(*FILE_ORDER).collect()]
    assert rows == [("1", 'says "hi"', "$1"), ("2", "two\nlines", None), ("3", None, None)]


def test_sentinel_tokens_keep_na_as_data(spark, tmp_path):
    df = read_sentinel_csv(spark, write(tmp_path, "b.csv", "id,rating\n1,NA\n2,Not Available\n3,\n"))
    assert [r.rating for r in df.orderBy("id").collect()] == ["NA", None, None]


def test_short_rows_padded_long_rows_rejected(spark, tmp_path):
    short = read_text_csv(spark, write(tmp_path, "c.csv", 'a,b,c\n1,2\n"x,y",2,3\n'))
    assert sorted((r.a, r.b, r.c) for r in short.collect()) == [("1", "2", None), ("x,y", "2", "3")]
    long = read_text_csv(spark, write(tmp_path, "d.csv", "a,b\n1,2,3\n"))
    with pytest.raises(Exception, match="too many fields"):
        long.collect()


def test_typed_by_name_and_missing_columns(spark, tmp_path):
    path = write(tmp_path, "e.csv", "extra,clicks,date\nx,5,2025-01-02\n")
    df = read_typed_csv(spark, path, {"date": "date", "clicks": "bigint"})
    r = df.first()
    assert (r.extra, r.clicks, str(r.date)) == ("x", 5, "2025-01-02")
    with pytest.raises(ValueError, match="spend.*revenue"):
        read_typed_csv(spark, path, {"spend": "double", "revenue": "double"})


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("  padded ", None, 'q"uote'), ("", "b", "line\nbreak")], "a string, b string, c string")
    out = str(tmp_path / "out")
    write_csv(df, out)
    back = read_text_csv(spark, out, null_tokens=(), multi_line=True, keep_order=False)
    got = sorted((r.a, r.b, r.c) for r in back.collect())
    assert got == sorted([("  padded ", None, 'q"uote'), ("", "b", "line\nbreak")])


def test_file_order_survives_many_splits(spark, tmp_path):
    path = tmp_path / "many.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("seq,payload\n")
        for i in range(50000):
            fh.write(f"{i},row-{(i * 7919) % 50000}\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        df = read_text_csv(spark, str(path))
        assert df.rdd.getNumPartitions() > 10
        seq = [int(r.seq) for r in df.orderBy(*FILE_ORDER).select("seq").collect()]
    finally:
        spark.conf.set(key, before)
    assert seq == list(range(50000))


def test_repeated_headers_get_positional_names(spark, tmp_path):
    df = read_text_csv(spark, write(tmp_path, "dup.csv", "a,a,b\n1,2,3\n"), keep_order=False)
    assert df.columns == ["a0", "a1", "b"]
    assert [tuple(r) for r in df.collect()] == [("1", "2", "3")]


def test_bare_count_works(spark, tmp_path):
    path = write(tmp_path, "count.csv", "a,b\n1,2\n3,4\n")
    assert read_text_csv(spark, path).count() == 2
    assert read_text_csv(spark, path, keep_order=False).count() == 2


def test_csv_exports_become_tables_for_other_jobs(spark, tmp_path, capsys):
    from marketlens.jobs import channel, exports
    # Made-up exports: a byte-order mark, columns in another order, a line break in a title.
    (tmp_path / "videos.csv").write_text(
        "﻿publish_date,video_id,channel_id,video_title,impressions,ctr_percent,views,avg_percent_viewed,subscribers_gained\n"
        '2025-01-01,a,c,"One, ""two""\nthree",100,2.0,1,1.0,1\n2025-12-01,b,c,NA,100,3.0,1,1.0,\n', encoding="utf-8")
    (tmp_path / "ad_spend.csv").write_text("date,channel,segment,spend,impressions,clicks,conversions,revenue\n")
    (tmp_path / "facility_extract.csv").write_text(
        "facility_id,facility_name,state,hospital_type,hospital_ownership,hospital_overall_rating\n007, NA ,NA,x,y,Not Available\n")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in exports.csv_exports_load(spark, str(tmp_path)).collect()}
    assert found["videos", "video_title"] == (2, 1, 1) and found["videos", "channel_id"] == (2, 2, 1)
    assert found["ad_spend", "spend"] == (0, 0, 0)
    assert found["facility_extract", "state"] == (1, 1, 1) and found["facility_extract", "hospital_overall_rating"] == (1, 0, 0)
    folder = capsys.readouterr().out.split("Typed tables: ")[1].strip()
    assert spark.read.parquet(f"{folder}/videos.parquet").where("video_id = 'a'").first().video_title == 'One, "two"\nthree'
    assert channel.lift_summary(spark, folder).first().lift_percent == 50.0
