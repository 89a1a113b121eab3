"""Tests for loading delimited files. All records, including malformed ones, are synthetic."""

from dataclasses import replace

import pytest

from cellwake.plans.ingest import loads
from cellwake.plans.ingest.ledger import ResumableLoad
from cellwake.plans.ingest.loads import LoadError, load_files, export_and_reload
from cellwake.sources import delimited
from cellwake.sources.schemas import SIGNALS
from cellwake.sources.targets import FolderTable
from tests.support import (
    Interrupted,
    to_multiset,
    inject_failure,
    sum_plan_metric,
    table,
)

PAIRS_LAYOUT = replace(delimited.STATION_ADDR, separator="\t", multiline=False)


def load(spark, folder, layout, text, schema=None):
    """Load one file and return the target rows and each reject's first field, reason and position."""
    (folder / "in").mkdir()
    (folder / "in" / "a [1].txt").write_bytes(text.encode())
    target = FolderTable(spark, f"{folder}/target", schema or layout.schema)
    rejects = FolderTable(spark, f"{folder}/rejects", delimited.REJECTS_SCHEMA)
    load_files(spark, f"{folder}/in/a [1].txt", layout, target, rejects)
    assert rejects.read().where("file_name != 'a [1].txt'").isEmpty()
    return to_multiset(target.read()), to_multiset(
        rejects.read().select("first_field", "reason", "field_no")
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["unix", "windows"])
@pytest.mark.parametrize("multiline", [False, True], ids=["lines", "multiline"])
def test_every_record_is_accepted_or_rejected(spark, tmp_path, multiline, line_end):
    lines = [
        "bs_seq,bs_addr",
        "1,人民路",
        '2,"a, ""b"""',
        "3,",
        "",
        "4",
        "5,NULL",
        "6,a,",
        " ",
    ]
    text = line_end.join([*lines, '""', "7, \\N ", "1,人民路"])
    layout = replace(delimited.STATION_ADDR, multiline=multiline)
    rows, rejects = load(spark, tmp_path, layout, text)
    assert rows == to_multiset(
        [(1, "人民路"), (1, "人民路"), (2, 'a, "b"'), (3, ""), (4, None), (5, "NULL")]
        + [(None, None), (7, " \\N ")]
    )
    assert rejects == to_multiset(
        [
            ("bs_seq", "bad_number", 1),
            ("6", "too_many_fields", 3),
            (" ", "bad_number", 1),
        ]
    )


def test_pads_missing_fields_and_rejects_extra_fields_in_large_multiline_file(
    spark, tmp_path
):
    addresses = [f"{n}\n" + "路" * (n % 701) for n in range(9000)]
    text = "\n".join(
        f'{n},,,,"{address}"' + ",," * (n % 2) for n, address in enumerate(addresses)
    )
    rows, rejects = load(spark, tmp_path, delimited.STATION_CATEGORY, text)
    assert rows == to_multiset(
        (n, "", "", "", addresses[n], None) for n in range(0, 9000, 2)
    )
    assert rejects == to_multiset(
        (str(n), "too_many_fields", 7) for n in range(1, 9000, 2)
    )


def test_rejects_unclosed_quote_at_end_of_line(spark, tmp_path):
    rows, rejects = load(spark, tmp_path, PAIRS_LAYOUT, '1\t"cut\n2\twhole')
    assert (rows, rejects) == (
        to_multiset([(2, "whole")]),
        to_multiset([("1", "unclosed_quote", 2)]),
    )


def test_fields_are_validated_against_target_schema_and_mapped_by_name(spark, tmp_path):
    schema = table(
        spark, "note string, BS_ADDR date, file_name string, bs_seq tinyint", []
    ).schema
    rows, rejects = load(spark, tmp_path, PAIRS_LAYOUT, "1\t\n300\t\n2\tsoon", schema)
    assert rows == to_multiset([(None, None, "a [1].txt", 1)])
    assert rejects == to_multiset([("300", "bad_number", 1), ("2", "bad_value", 2)])


def test_load_without_quarantine_fails_on_bad_record_and_writes_nothing(
    spark, tmp_path
):
    (tmp_path / "flows.tsv").write_text("good\nkey\tnoon\t\t\t\t\t\tmany\t1")
    target = FolderTable(spark, f"{tmp_path}/target", delimited.FLOW_TOTALS.schema)
    with pytest.raises(
        LoadError, match="flows.tsv: bad_number at field 8 .* 'key', 'noon'"
    ):
        load_files(spark, f"{tmp_path}/flows.tsv", delimited.FLOW_TOTALS, target)
    assert not target.exists()


@pytest.mark.parametrize("quarantine", [True, False], ids=["quarantine", "strict"])
def test_valid_input_is_parsed_once(spark, tmp_path, monkeypatch, quarantine):
    parsed_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(len(batch))
            yield batch

    def read_and_count_records(*args):
        records = delimited.read_records(*args)
        return records.mapInArrow(count_rows, records.schema.toNullable())

    monkeypatch.setattr(loads, "read_records", read_and_count_records)
    (tmp_path / "pairs.tsv").write_text("1\tx\n\n2\ty\n2\ty")
    target = FolderTable(spark, f"{tmp_path}/target", PAIRS_LAYOUT.schema)
    rejects = (
        FolderTable(spark, f"{tmp_path}/rejects", delimited.REJECTS_SCHEMA)
        if quarantine
        else None
    )
    assert load_files(
        spark, f"{tmp_path}/pairs.tsv", PAIRS_LAYOUT, target, rejects
    ) == (3, 3, 0, [])
    assert parsed_count.value == target.read().count() == 3


def test_rescans_only_files_with_bad_records(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    for name, text in {
        "a": "1\tx",
        "b 1%+": "2\ty\nbad\nworse",
        "c": "3\tz",
        "d": "",
    }.items():
        (tmp_path / "in" / name).write_text(text)
    target = FolderTable(spark, f"{tmp_path}/target", PAIRS_LAYOUT.schema)
    rejects = FolderTable(spark, f"{tmp_path}/rejects", delimited.REJECTS_SCHEMA)
    appended_dfs = []
    monkeypatch.setattr(rejects, "append", appended_dfs.append)
    assert load_files(spark, f"{tmp_path}/in", PAIRS_LAYOUT, target, rejects) == (
        5,
        3,
        2,
        ["b 1%+"],
    )
    assert (
        sum_plan_metric(appended_dfs[0], "Scan text", "numFiles") == 1
        and appended_dfs[0].count() == 2
    )


def test_schema_evolution_requires_add_columns(spark, tmp_path):
    (tmp_path / "pairs.tsv").write_text("2\tnew")
    target = FolderTable(spark, f"{tmp_path}/target", PAIRS_LAYOUT.schema[:1])
    target.append(table(spark, target.schema, [(1,)]))
    with pytest.raises(ValueError, match="no column for"):
        load_files(spark, f"{tmp_path}/pairs.tsv", PAIRS_LAYOUT, target)
    load_files(spark, f"{tmp_path}/pairs.tsv", PAIRS_LAYOUT, target, add_columns=True)
    assert to_multiset(FolderTable.existing(spark, target.path).read()) == to_multiset(
        [(1, None), (2, "new")]
    )


def test_export_and_reload_round_trips_arbitrary_text(spark, tmp_path):
    texts = [
        "\ufeffmark",
        '"',
        '""',
        "\\",
        '\\"',
        "a\tb",
        "\r",
        "\n",
        "a\r\nb\n",
        " ",
        "#",
        "\0",
    ]
    texts += ["中" * 99_999, "\uffff", ""]
    schema = table(spark, "a string, n long, b string", []).schema
    rows = [(text, index, text) for index, text in enumerate(texts)]
    target = FolderTable(spark, f"{tmp_path}/target", schema)
    target.append(table(spark, schema, rows[:2]))
    source_df = table(spark, schema, [*rows, (None, None, None)])

    export_and_reload(
        source_df, f"{tmp_path}/files", delimited.Layout("any", schema, "\t"), target
    )

    assert to_multiset(target.read()) == to_multiset([*rows[:2], *rows, ("", None, "")])


def test_export_and_reload_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    target = FolderTable(spark, f"{tmp_path}/target", PAIRS_LAYOUT.schema)
    original_append = target.append
    monkeypatch.setattr(
        target, "append", lambda rows, add_columns: original_append(rows.limit(1))
    )
    source_df = table(spark, PAIRS_LAYOUT.schema, [(1, "a"), (2, "b")])
    with pytest.raises(LoadError, match="2 were sent but 1 arrived"):
        export_and_reload(source_df, f"{tmp_path}/files", PAIRS_LAYOUT, target)


@pytest.mark.parametrize(
    "part, method", [("rows", "replace_partitions"), ("ledger", "append")]
)
def test_resumed_load_ingests_each_file_exactly_once(
    spark, tmp_path, monkeypatch, part, method
):
    source = tmp_path / "in"
    source.mkdir()
    files = {
        "a.tsv": "1\tx\n1\tx",
        "b 100%+.tsv": "2\ty\nbad\n\n3",
        "c*.tsv": "bad",
        "d.tsv": "",
    }
    for name, text in files.items():
        (source / name).write_text(text)

    interrupted_load = ResumableLoad(spark, f"{tmp_path}/state", PAIRS_LAYOUT)
    inject_failure(monkeypatch, getattr(interrupted_load, part), method, on_call=2)
    with pytest.raises(Interrupted):
        interrupted_load.run(str(source), files_per_step=1)

    resumed_load = ResumableLoad(spark, f"{tmp_path}/state", PAIRS_LAYOUT)
    assert [resumed_load.run(str(source)) for _ in range(2)] == [3, 0]
    assert to_multiset(resumed_load.account()) == to_multiset(
        [
            ("a.tsv", 2, 2, 0),
            ("b 100%+.tsv", 3, 2, 1),
            ("c*.tsv", 1, 0, 1),
            ("d.tsv", 0, 0, 0),
        ]
    )


def test_rejects_files_in_subfolders_to_prevent_overwrites(spark, tmp_path):
    (tmp_path / "in/monday").mkdir(parents=True)
    (tmp_path / "in/monday/part-0").write_text("1\tx")
    resumable_load = ResumableLoad(spark, f"{tmp_path}/state", PAIRS_LAYOUT)
    with pytest.raises(LoadError, match="part-0 lies in a subfolder"):
        resumable_load.run(f"{tmp_path}/in")
    assert not resumable_load.rows.exists()


def test_missing_source_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ResumableLoad(spark, f"{tmp_path}/state", PAIRS_LAYOUT).run(
            f"{tmp_path}/absent"
        )
