import re
from decimal import Decimal

import pytest

from tests.support import WEEK_1, make_order_item, make_order, values, write_feed
from tillhouse import Lake
from tillhouse.cli import COMMANDS, main
from tillhouse.plans.audit import RUN_LOG


@pytest.fixture
def source(tmp_path):
    return write_feed(
        tmp_path / "source",
        src_customers=[{"customer_id": 1}],
        src_products=[
            {"product_id": 1, "brand": "acme", "price": Decimal(20), "is_active": True}
        ],
        src_orders=[make_order(1)],
        src_order_items=[make_order_item(1)],
        chg_order_items=[make_order_item(2, extracted_at=WEEK_1)],
    )


def test_all_commands_run_in_listed_order(spark, source, tmp_path, capsys):
    options = {
        "--source": source,
        "--lake": str(tmp_path / "lake"),
        "--audit": str(tmp_path / "logs"),
        "--snapshot-time": "2026-01-01",
        "--run-id": "nightly",
        "--by": "dim_product.brand",
        "--factor": "1.10",
    }
    for name, command in COMMANDS.items():
        positional_args = ["top_categories"] if name in ("report", "query") else []
        main(
            [
                name,
                *positional_args,
                *(f"{o}={options[o]}" for o in command.options if o in options),
            ]
        )

    stdout = capsys.readouterr().out
    assert "|Acme |200.00 " in stdout
    assert re.findall(r"\|nightly\|load +\|(\d) ", stdout) == list("12345678")
    lake = Lake.under(spark, options["--lake"], audit=options["--audit"])
    assert set(values(lake.audit.read(RUN_LOG), "run_id", "status")) == {
        ("nightly", "SUCCESS")
    }
    assert values(lake.bronze.read("products"), "price") == [22]


def test_query_writes_result_to_output_path(spark, source, tmp_path):
    output = str(tmp_path / "result")
    main(["query", "top_products", "--source", source, "--output", output])
    assert values(spark.read.parquet(output), "product_id", "net_sales") == [(1, 100)]


def test_rejects_unknown_query(source):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--source", source])


def test_missing_input_table_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="^tillhouse: No table has been written at .*enriched$"
    ):
        main(["report", "top_products", "--lake", str(tmp_path)])
