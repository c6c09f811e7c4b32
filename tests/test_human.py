"""Archive loading and typed drug-safety views on ZIPs built in the test."""

import datetime as dt
import io
import random
import zipfile

from pyspark.sql import functions as F

from kilnflow.jobs import human as jobs
from kilnflow.plans import human as m
from kilnflow.session import new_work_dir
from kilnflow.sinks.tables import LoadTable, stored_columns_of
from kilnflow.sources.archives import archive_headers, archive_lines, member_route

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

DEMO_HEADER = (
    "primaryid$caseid$caseversion$i_f_code$event_dt$mfr_dt$init_fda_dt$fda_dt$rept_cod$auth_num$mfr_num$"
    "mfr_sndr$lit_ref$age$age_cod$age_grp$sex$e_sub$wt$wt_cod$rept_dt$to_mfr$occp_cod$reporter_country$occr_country"
)


def demo_line(pid, wt="70", rc="US", oc="FR", fda="20240105"):
    fields = [pid, pid[:-1], pid[-1], "I", "20240101", "", "20240102", fda, "EXP", "", "", "", "", "40", "YR",
              "", "F", "Y", wt, "KG", "20240103", "", "MD", rc, oc]
    return "$".join(fields)


def make_zip(members):
    # Made-up quarterly extract for the test.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def archives_df(spark, items):
    rows = [(name, T0 + dt.timedelta(days=i), make_zip(members)) for i, (name, members) in enumerate(items)]
    return spark.createDataFrame(rows, "archive_name string, received_at timestamp, content binary")


def test_member_routing():
    assert member_route("ASCII/DEMO24Q1.txt") == ("DEMO", None)
    assert member_route("ASCII/THER24Q1.txt") == (None, "unknown_table")
    assert member_route("ascii/DRUG24Q1.txt") == (None, "filtered")
    assert member_route("ASCII/DEMO24Q1.pdf") == (None, "filtered")
    assert member_route("Readme.txt") == (None, "filtered")


def test_parse_crlf_empty_fields_and_extra_columns(spark):
    text = "primaryid$caseid$outc_cod$extra\r\n007$$x$e1\r\n008$8$DE$\r\n"
    arch = archives_df(spark, [("q1.zip", {"ASCII/OUTC24Q1.txt": text, "ASCII/THER24Q1.txt": "a$b\n1$2\n"})])
    rows = jobs.raw_rows(arch, "OUTC").orderBy("primaryid").collect()
    assert [(r.primaryid, r.caseid, r.outc_cod, r.extra) for r in rows] == [("007", None, "x", "e1"), ("008", "8", "DE", None)]
    assert rows[0]["_hash_id"] is not None
    rej = {r.member_name: r.reason for r in jobs.archive_members(arch).collect() if r.reason}
    assert rej == {"ASCII/THER24Q1.txt": "unknown_table"}


def test_key_hash_load_keeps_in_archive_repeats(spark):
    head = "primaryid$caseid$pt$drug_rec_act\n"
    a = head + "11$1$a$\n11$1$a$\n12$1$b$\n"
    b = head + "12$1$b$x\n13$1$c$\n"
    arch = archives_df(spark, [("a.zip", {"ASCII/REAC1.txt": a}), ("b.zip", {"ASCII/REAC2.txt": b}),
                               ("c.zip", {"ASCII/REAC3.txt": b})])
    root = new_work_dir(spark, "test_human_load")
    audit = jobs.load_archives(spark, arch, root)
    reac = sorted((r.archive_name, r.offered, r.inserted, r.skipped, r.total)
                  for r in audit.collect() if r.table_name == "SRC_REAC")
    assert reac == [("a.zip", 3, 3, 0, 3), ("b.zip", 2, 1, 1, 4), ("c.zip", 2, 0, 2, 4)]
    again = jobs.load_archives(spark, arch, root).collect()
    assert sum(r.inserted for r in again) == 0
    assert jobs.raw_rows(arch, "REAC").count() == 4


def test_demographics_types_and_defaults(spark):
    text = DEMO_HEADER + "\n" + "\n".join(
        [demo_line("11", wt="72.5"), demo_line("21", wt="0.4", rc="", oc="FR"), demo_line("31", wt="", oc=""),
         demo_line("41", wt="abc", rc="", oc="", fda="202401")]
    )
    arch = archives_df(spark, [("d.zip", {"ASCII/DEMO24Q1.txt": text})])
    demo = m.demographics(jobs.raw_rows(arch, "DEMO")).orderBy("primaryid").collect()
    assert [r.wt for r in demo] == [73, 0, -1, -1]
    assert [r.origin_country for r in demo] == ["US", "FR", "US", "n/a"]
    assert demo[0].fda_dt == dt.datetime(2024, 1, 5) and demo[3].fda_dt == dt.datetime(9999, 12, 31)
    assert demo[0].gender == "F" and demo[0].auth_num == "n/a"


def test_latest_case_version(spark):
    rows = [(11, 1, 1, dt.datetime(2024, 1, 1)), (12, 1, 2, dt.datetime(2023, 1, 1)), (13, 1, 2, dt.datetime(2023, 1, 1)),
            (21, 2, 1, None), (22, 2, 1, dt.datetime(2020, 1, 1)), (99, None, 5, None)]
    df = spark.createDataFrame(rows, "primaryid bigint, caseid bigint, caseversion bigint, fda_dt timestamp_ntz")
    got = {r.caseid: r.primaryid for r in m.latest_case_version(df).collect()}
    assert got == {1: 13, 2: 22}


def test_duplicate_case_clusters_link_on_shared_facts(spark, tmp_path):
    from kilnflow.jobs import human

    def demo(pid, case, mfr="", event="20240101", age="40", sex="F", country="US"):
        fields = [pid, case, "1", "I", event, "", "20240102", "20240105", "EXP", "", mfr, "", "", age, "YR",
                  "", sex, "Y", "70", "KG", "20240103", "", "MD", country, ""]
        return "$".join(fields)

    # Made-up reports: 11 and 21 share demographics and a reaction term; 31 shares a maker
    # report number with 41; 51 matches 11's demographics but no term.
    demo_text = DEMO_HEADER + "\n" + "\n".join([
        demo("11", "1"), demo("21", "2"), demo("31", "3", mfr="MFR-9", age="50"),
        demo("41", "4", mfr="MFR-9", age="60"), demo("51", "5"),
    ])
    reac = "primaryid$caseid$pt$drug_rec_act\n11$1$Nausea$\n21$2$Nausea$\n21$2$Rash$\n51$5$Fever$\n"
    arch = archives_df(spark, [("d.zip", {"ASCII/DEMO24Q1.txt": demo_text, "ASCII/REAC24Q1.txt": reac})])
    src = tmp_path / "src"
    src.mkdir()
    arch.write.parquet(str(src / "drug_safety_archives.parquet"))
    got = {(r.caseid, r.cluster_id, r.cluster_size) for r in human.human_duplicate_case_clusters(spark, str(src)).collect()}
    assert got == {(1, 11, 2), (2, 11, 2), (3, 31, 2), (4, 31, 2)}


def test_read_landing_archives(spark, tmp_path):
    import os

    from kilnflow.sources.archives import read_landing_archives

    # Made-up archives dropped in a landing folder.
    for i, name in enumerate(["a.zip", "b.zip"]):
        path = tmp_path / name
        path.write_bytes(make_zip({"ASCII/OUTC1.txt": "primaryid$caseid$outc_cod\n1$1$DE\n"}))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    (tmp_path / "notes.txt").write_text("not an archive")
    got = sorted((r.archive_name, r.received_at.timestamp()) for r in read_landing_archives(spark, str(tmp_path)).collect())
    assert got == [("a.zip", 1_700_000_000.0), ("b.zip", 1_700_000_001.0)]


def test_lone_carriage_return_stays_in_its_field(spark):
    # Made-up member whose text field holds a bare carriage return.
    text = "primaryid$caseid$pt$drug_rec_act\r\n11$1$Rash\rItch$\r\n12$1$Fever$\n"
    arch = archives_df(spark, [("r.zip", {"ASCII/REAC1.txt": text})])
    rows = sorted((r.primaryid, r.pt) for r in jobs.raw_rows(arch, "REAC").collect())
    assert rows == [("11", "Rash\rItch"), ("12", "Fever")]


def test_member_without_rows_is_audited(spark):
    head = "primaryid$caseid$outc_cod\n"
    arch = archives_df(spark, [("a.zip", {"ASCII/OUTC1.txt": head + "1$1$DE\n"}), ("b.zip", {"ASCII/OUTC2.txt": head})])
    audit = jobs.load_archives(spark, arch, new_work_dir(spark, "test_empty_member")).collect()
    got = sorted((r.archive_name, r.offered, r.inserted, r.total) for r in audit if r.table_name == "SRC_OUTC")
    assert got == [("a.zip", 1, 1, 1), ("b.zip", 0, 0, 1)]


def test_archives_may_add_and_lack_columns(spark):
    # Made-up archives whose headers differ.
    arch = archives_df(spark, [
        ("a.zip", {"ASCII/OUTC1.txt": "primaryid$caseid$outc_cod\n1$1$DE\n"}),
        ("b.zip", {"ASCII/OUTC2.txt": "primaryid$caseid$outc_cod$zone$area\n2$2$HO$z$a\n"}),
        ("c.zip", {"ASCII/OUTC3.txt": "primaryid$outc_cod\n3$LT\n"}),
    ])
    expect = [("1", "1", "DE", None, None), ("2", "2", "HO", "a", "z"), ("3", None, "LT", None, None)]

    def stored(root):
        table = LoadTable(spark, root, jobs._raw_schema(stored_columns_of(spark, root)[:-2]))
        rows = table.read().select("primaryid", "caseid", "outc_cod", "area", "zone")
        return sorted(tuple(r) for r in rows.collect())

    together = new_work_dir(spark, "test_headers")
    jobs.load_archives(spark, arch, together)
    assert stored(f"{together}/SRC_OUTC") == expect
    apart = new_work_dir(spark, "test_headers")
    for name in ("a.zip", "b.zip", "c.zip"):
        jobs.load_archives(spark, arch.where(F.col("archive_name") == name), apart)
    assert stored(f"{apart}/SRC_OUTC") == expect


def test_lines_of_one_archive_reach_many_tasks(spark):
    # Made-up lines, random so that they stay large when compressed.
    drawn = random.Random(1).randbytes(4_000_000).hex()
    rows = [f"{k}${drawn[1000 * k : 1000 * k + 1000]}" for k in range(8_000)]
    arch = archives_df(spark, [("a.zip", {"ASCII/OUTC1.txt": "\n".join(["primaryid$outc_cod", *rows])})])
    lines = archive_lines(arch).where("line IS NOT NULL")
    assert lines.select(F.spark_partition_id()).distinct().count() > 1
    assert [r.line for r in lines.orderBy("line_no").collect()] == rows
    assert lines.agg(F.min("line_no"), F.max("line_no")).first()[:] == (1, 8_000)


def test_only_the_wanted_members_are_read(spark):
    arch = archives_df(spark, [("a.zip", {"ASCII/OUTC1.txt": "primaryid$outc_cod\n1$DE\n", "ASCII/REAC1.txt": "primaryid$pt\n1$Rash\n"})])
    assert {r.table_name for r in archive_lines(arch, ("REAC",)).collect()} == {"REAC"}
    assert sorted(tuple(r) for r in archive_headers(arch).collect()) == [("OUTC", "primaryid$outc_cod"), ("REAC", "primaryid$pt")]


def test_a_load_writes_one_file_for_each_small_archive(spark):
    text = "primaryid$caseid$outc_cod\n" + "".join(f"{i}$1$DE\n" for i in range(500))  # made up for the test
    arch = archives_df(spark, [(f"{k}.zip", {"ASCII/OUTC1.txt": text.replace("$DE", f"$D{k}")}) for k in range(3)])
    root = new_work_dir(spark, "test_files_per_archive")
    # As with many rows, when Spark does not merge the tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.load_archives(spark, arch, root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(f"{root}/SRC_OUTC").where("primaryid IS NOT NULL")
    rows = stored.select("archive_name", F.input_file_name().alias("file")).collect()
    assert len(rows) == 1500
    assert len({(r.archive_name, r.file) for r in rows}) == 3
