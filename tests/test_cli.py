import json
from collections import Counter

import pytest

from swipewatch.cli import main
from swipewatch.plans import get_job_catalogue
from swipewatch.sources.outputs import SnapshotTable
from swipewatch.streaming.consumer import Consumer
from swipewatch.streaming.detector import Outputs
from tests.support import made_up, model
from tests.support.data import assert_same_rows, collect_rows


def export_to_folder(tables, table_name, tmp_path):
    folder = tmp_path / table_name
    folder.mkdir()
    (folder / "0.parquet").hardlink_to(f"{tables.path}/{table_name}.parquet")
    return str(folder)


def test_list_prints_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_job_catalogue()
    )


def test_stream_matches_repeated_backfill_with_custom_settings(spark, odd, tmp_path):
    options = [
        "--folder",
        export_to_folder(odd, "raw_messages", tmp_path),
        "--window-seconds",
        "300",
        "--min-payments",
        "3",
    ]
    main(["detect", "--mode", "scheduled", "--output", f"{tmp_path}/live", *options])
    main(["compact", "--output", f"{tmp_path}/live"])
    for _ in range(2):
        main(["backfill", "--output", f"{tmp_path}/rebuilt", *options])

    live = Outputs.tables(spark, f"{tmp_path}/live")
    for name, table in {
        "processed": live.processed.changes,
        "rejects": live.rejects,
        "alerts": live.alerts,
    }.items():
        backfill_df = (
            SnapshotTable(spark, f"{tmp_path}/rebuilt/{name}")
            .read()
            .drop("generated_at")
        )
        assert_same_rows(
            table.read().select(*backfill_df.columns), collect_rows(backfill_df)
        )
    assert (
        not live.alerts.read()
        .where("alert_type = 'HIGH_FREQUENCY' and transaction_count = 3")
        .isEmpty()
    )


def test_detect_files_writes_json_lines(spark, tmp_path):
    # Synthetic export: a burst across three countries, a duplicate, a late event, a non-alerting card and two invalid lines.
    events = [
        made_up.make_event(0, amount=150_000, note="kept"),
        *[made_up.make_event(5, amount=200_000, merchant_id="m2")] * 2,
        made_up.make_event(10, amount=3_000_000, merchant_id="m3", country="AR"),
        made_up.make_event(15, amount=2_500_000, merchant_id="m4", country="BR"),
        made_up.make_event(-180),
        made_up.make_event(60, key="c2", status="DECLINED"),
        made_up.make_event(event_id="", amount=-1, currency="USD"),
    ]
    for delivery in ("first", "again"):
        (tmp_path / "in" / delivery).mkdir(parents=True)
        (tmp_path / "in" / delivery / "export.jsonl").write_text(
            "\n".join(map(json.dumps, events)) + "\n{cut\n"
        )
    main(["detect-files", "--folder", f"{tmp_path}/in", "--output", f"{tmp_path}/out"])

    processed, rejects, alerts = (
        [
            json.loads(line)
            for (line,) in collect_rows(
                SnapshotTable(spark, f"{tmp_path}/out/{name}", "text").read()
            )
        ]
        for name in ("processed", "rejects", "alerts")
    )
    assert sorted(processed, key=lambda event: event["event_time"]) == [
        events[index] for index in (0, 1, 3, 4, 6)
    ]
    schema_reason, late_reason, json_reason = sorted(
        reject["reason"] for reject in rejects
    )
    assert [part.split("'")[1] for part in schema_reason.split("; ")] == [
        "amount",
        "currency",
        "event_id",
    ]
    assert late_reason.startswith(
        "descartado_por_tardio: atraso=195s"
    ) and json_reason.startswith("json_invalido: ")
    assert sorted(alert["alert_type"] for alert in alerts) == [
        "HIGH_AMOUNT",
        "MULTI_COUNTRY",
        "MULTI_MERCHANT",
    ]
    assert {(alert["transaction_count"], alert["amount_sum"]) for alert in alerts} == {
        (4, 5_850_000)
    }
    assert SnapshotTable(spark, f"{tmp_path}/out/outcomes").read().count() == 9


def test_consume_twice_and_compact(spark, odd, tmp_path, capsys):
    main(
        [
            "consume",
            "--once",
            "--folder",
            export_to_folder(odd, "output_messages", tmp_path),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    (tmp_path / "output_messages" / "again.parquet").hardlink_to(
        f"{odd.path}/output_messages.parquet"
    )
    main(
        [
            "consume",
            "--once",
            "--folder",
            f"{tmp_path}/output_messages",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    main(["compact", "--output", f"{tmp_path}/out"])
    alerts_df = Consumer(spark, f"{tmp_path}/out").alerts.read()
    expected = Counter(
        alert.alert_id for alert in 2 * model.well_formed_alerts(odd.output_messages)
    )
    assert_same_rows(alerts_df.select("alert_id", "versions"), expected.items())
    assert (
        all("/compacted/" in path for path in alerts_df.inputFiles())
        and "distinct_alerts" in capsys.readouterr().out
    )


def test_skew_prints_health_status_and_rejects_unknown_topic(
    odd, empty, tmp_path, capsys
):
    main(
        [
            "skew",
            "--folder",
            f"{odd.path}/raw_messages.parquet",
            "--output",
            str(tmp_path),
        ]
    )
    assert "is_healthy" in capsys.readouterr().out
    options = [
        "--partitions",
        f"{odd.path}/topic_partitions.parquet",
        "--raw-topic",
        "typo",
        "--output",
        str(tmp_path),
    ]
    with pytest.raises(SystemExit, match="'typo' does not exist"):
        main(["skew", "--folder", f"{empty.path}/raw_messages.parquet", *options])


def test_report_forwards_settings_and_rejects_unsupported_ones(spark, odd, tmp_path):
    options = [
        "--tables",
        odd.path,
        "--output",
        str(tmp_path),
        "--late-limit-seconds",
        "5",
    ]
    main(["report", "late_gate", *options])
    expected = [
        (payment.record_id, payment.too_late)
        for payment in model.flag_too_late(odd.card_payments, limit=5)
    ]
    assert_same_rows(
        SnapshotTable(spark, f"{tmp_path}/result")
        .read()
        .select("record_id", "too_late"),
        expected,
    )
    with pytest.raises(SystemExit, match="no limits"):
        main(["report", "hot_cards", *options])


def test_detect_loads_rules_from_table(spark, odd, tmp_path):
    options = [
        "--folder",
        export_to_folder(odd, "raw_messages", tmp_path),
        "--rules",
        f"{odd.path}/rule_settings.parquet",
    ]
    main(["detect", "--mode", "scheduled", "--output", f"{tmp_path}/out", *options])
    deduplicated = model.dedup(
        model.timely(model.flag_too_late(model.valid(model.checked(odd.raw_messages))))
    )
    alerts_df = spark.read.parquet(f"{tmp_path}/out/rule_alerts/changes").drop(
        "generated_at", "batch"
    )
    assert_same_rows(
        alerts_df, model.configured_alerts(deduplicated, odd.rule_settings)
    )
