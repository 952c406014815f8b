"""Files of any size and layout, external stores, and the command line. All rows are made up for the tests."""

import os
import random

import pytest

from quotelake.operators.landing_archive import read_archive, write_compacted
from quotelake.plans import loads
from quotelake.plans.cli import main
from quotelake.schemas import LANDING_HEADER
from quotelake.session import work_path
from quotelake.sinks.bar_table import read_bar_table
from quotelake.sinks.external_store import BarStore, sync_bars
from quotelake.sources.line_files import read_line_files
from tests.oracle import spark_rows


def rows_of(df):
    return sorted(spark_rows(df)[1], key=repr)


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark, tmp_path):
    pick = random.Random(3)
    texts = {"a": [f"{i}," + "x" * pick.randint(0, 60) for i in range(3000)], "b": ["", "one", "", ""], "c": ["only"], "d": []}
    for name, lines in texts.items():
        end = "" if name == "c" else "\r\n" if name == "a" else "\n"
        (tmp_path / name).write_text((end or "\n").join(lines) + (end if lines else ""), newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = read_line_files(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 5
        got = {(os.path.basename(r.path), r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}


def test_both_verbs_load_into_plain_tables(spark, sf001, tmp_path, capsys):
    spark.read.parquet(f"{sf001}/stock_bars.parquet").coalesce(1).write.parquet(f"{tmp_path}/stock_bars.parquet")
    before = spark.read.parquet(f"{tmp_path}/stock_bars.parquet").count()
    (tmp_path / "1.csv").write_text(f"{LANDING_HEADER}\nZZZ,1,2,1,2,5,2024-05-15T00:00:00Z\n,1,2,1,2,5,2024-05-15T00:00:00Z\n")
    (tmp_path / "2.csv").write_text("Stockcode,Tradingdate,Close\nYYY,2024-05-15,9\n")
    assert main(["load-landing", f"{tmp_path}/1.csv", "--tables", str(tmp_path)]) == 0
    assert "empty_symbol" in capsys.readouterr().out
    assert main(["load-backfill", f"{tmp_path}/2.csv", "--tables", str(tmp_path)]) == 0
    assert spark.read.parquet(f"{tmp_path}/stock_bars_by_day.parquet").count() == before + 2
    assert spark.read.parquet(f"{tmp_path}/stock_bars.parquet").count() == before
    assert main(["history", "ZZZ", "--tables", str(tmp_path)]) == 0
    assert "ZZZ" in capsys.readouterr().out


@pytest.mark.parametrize("fmt", ["orc", "json"])
def test_files_load_into_a_store_named_by_format(spark, tmp_path, fmt):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text(f"{LANDING_HEADER}\nAAA,1,2,1,2,nan,2024-05-15T00:00:00Z\nAAA,1,2,1,3,,2024-05-15T00:00:00Z\n")
    (tmp_path / "in/2.csv").write_text(f"{LANDING_HEADER}\nBBB,1,2,1,4,nan,2024-05-15T00:00:00Z\n")
    store = BarStore(fmt, {"path": f"{tmp_path}/store"})
    for _ in range(2):
        assert main(["load-landing", f"{tmp_path}/in", "--format", fmt, "--option", f"path={tmp_path}/store"]) == 0
        assert [(r.symbol, r.close, str(r.volume)) for r in store.read(spark).orderBy("symbol").collect()] == [("AAA", 3, "None"), ("BBB", 4, "nan")]
    # Each load sends each key once.
    assert spark.read.format(fmt).load(f"{tmp_path}/store").groupBy("version", "symbol").count().where("count > 1").count() == 0
    with pytest.raises(SystemExit):
        main(["load-landing", f"{tmp_path}/in"])


def test_sync_sends_what_differs_once(spark, odd, tmp_path):
    store = BarStore("orc", {"path": f"{tmp_path}/store"})
    loads.load_backfill_lines(spark, spark.read.parquet(f"{odd}/history_csv.parquet"), store)
    held = {(r.symbol, r.trading_date): [str(v) for v in r[2:]] for r in store.read(spark).collect()}
    bars = spark.read.parquet(f"{odd}/stock_bars.parquet").select("symbol", "trading_date", "high", "low", "open", "close", "volume")
    wanted = {(r.symbol, r.trading_date): [str(v) for v in r[2:]] for r in bars.collect()}
    sent = {(r.symbol, r.trading_date): (r.action, [str(v) for v in r[3:]]) for r in sync_bars(bars, store).collect()}
    assert sent == {key: ("changed" if key in held else "new", values) for key, values in wanted.items() if held.get(key) != values}
    assert {action for action, _ in sent.values()} == {"new", "changed"}
    assert {(r.symbol, r.trading_date): [str(v) for v in r[2:]] for r in store.read(spark).collect()} == held | wanted
    assert sync_bars(bars, store).count() == 0


@pytest.mark.parametrize("file_bytes", [10_485_760, 300])
def test_compacted_archive_holds_the_same_bars(spark, sf001, tmp_path, file_bytes):
    lines = spark.read.parquet(f"{sf001}/landed_csv.parquet")
    data = lines.where("line_no > 1 AND line != ''")
    first, second = f"{tmp_path}/first", f"{tmp_path}/second"
    write_compacted(lines, first, file_bytes)
    archive = read_archive(spark, first)
    assert sorted(r.line for r in archive.collect()) == sorted(r.line for r in data.select("line").distinct().collect())
    again = read_line_files(spark, first, keep_returns=True)
    write_compacted(again, second, file_bytes)
    assert rows_of(read_archive(spark, second)) == rows_of(archive)
    tables = [work_path(spark, "bars") for _ in range(2)]
    loads.load_landing_lines(spark, lines, tables[0])
    loads.load_landing_lines(spark, again, tables[1])
    assert rows_of(read_bar_table(spark, tables[0])) == rows_of(read_bar_table(spark, tables[1]))
    sizes = {}
    for folder, _, names in os.walk(first):
        for name in names:
            if name.startswith("part-"):
                path = os.path.join(folder, name)
                assert open(path).readline() == LANDING_HEADER + "\n"
                sizes.setdefault(folder, []).append(os.path.getsize(path) - len(LANDING_HEADER) - 1)
    assert len(sizes) > 5 and all(len(files) == 1 or sum(files) > file_bytes for files in sizes.values())
    assert file_bytes > 300 or max(map(len, sizes.values())) > 1
