from collections import defaultdict

import pytest

from starsmith import cli
from starsmith.loads.jobs import warehouse_refresh
from starsmith.sources.extracts import DELIVERY
from starsmith.sources.schemas import FACT_SALES
from starsmith.warehouse import AUDIT
from tests.support import assert_matches_reference, to_multiset, read_extract_rows


@pytest.fixture(scope="module")
def csv_folder(tmp_path_factory, small_data):
    """Write the sample delivery as CSV files and return their directory."""
    csv_dir = tmp_path_factory.mktemp("delivery")
    lines_by_file = defaultdict(list)
    for name, _, _, text in sorted(read_extract_rows(small_data, DELIVERY)):
        lines_by_file[name].append(text)
    for name, lines in lines_by_file.items():
        (csv_dir / name).write_bytes("\n".join(lines).encode())
    return str(csv_dir)


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master, settings: spark)
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    return lambda *args: cli.main([*args, *warehouse_args, "--run-date", "2025-01-01"])


def test_daily_workflow_end_to_end(
    spark, warehouse, run, csv_folder, small_data, capsys
):
    assert run("refresh", csv_folder, "--require", "customer_key_unique") == 0
    facts_df = warehouse.gold(FACT_SALES).read()
    assert to_multiset(facts_df) == to_multiset(
        warehouse_refresh(spark, small_data).select(facts_df.columns)
    )
    assert run("check") == cli.CHECKS_FAILED
    assert run("profile") == 0
    assert "unsold_products" in capsys.readouterr().out

    initial_customer_count = warehouse.read_silver().customers.count()
    assert run("new-customers", f"{small_data}/crm_cust_info_next.parquet") == 0
    assert warehouse.read_silver().customers.count() > initial_customer_count

    assert run("late-sales", f"{small_data}/crm_sales_details_late.parquet") == 0
    assert [run(command) for command in ("gold", "reports", "export")] == [0] * 3
    assert warehouse.gold("sales_wide").read().count() > facts_df.count()
    assert "gold/sales_wide/rows-" in capsys.readouterr().out
    assert run("run", "report_sales_cube") == 0
    assert "sales_amount" in capsys.readouterr().out

    assert (
        run(
            "sql",
            f"SELECT DISTINCT country FROM {warehouse.prefix}gold.report_customers",
        )
        == 0
    )
    assert "United States" in capsys.readouterr().out


def test_watch_loads_each_file_once(warehouse, run, csv_folder, small_data):
    assert [run("init"), run("watch", csv_folder), run("watch", csv_folder)] == [
        0,
        0,
        0,
    ]
    assert_matches_reference(
        warehouse.read_bronze().sales, small_data, "ingest_sales_csv"
    )


def test_aborted_load_sets_exit_code(run, csv_folder, capsys):
    assert run("bronze", csv_folder, "--max-rejects", "0") == cli.LOAD_STOPPED
    assert "lines were rejected; the limit is 0" in capsys.readouterr().out
    assert [run("bronze", csv_folder), run("silver")] == [0, 0]


def test_missing_extract_fails_load_and_skips_remaining_tables(
    warehouse, run, csv_folder
):
    missing_file_arg = f"erp_loc_a101={csv_folder}/not_delivered.csv"
    assert run("bronze", csv_folder, "--file", missing_file_arg) == cli.LOAD_STOPPED
    log_df = warehouse.table(AUDIT, "load_log").read().where("status != 'loaded'")
    assert dict(log_df.select("table_name", "status").collect()) == {
        "erp_loc_a101": "failed",
        "erp_px_cat_g1v2": "skipped",
        "total": "failed",
    }


def test_file_option_rejects_unknown_table(run, csv_folder, capsys):
    with pytest.raises(SystemExit):
        run("bronze", csv_folder, "--file", "customers=customers.csv")
    assert "'customers' is none of crm_cust_info" in capsys.readouterr().err
