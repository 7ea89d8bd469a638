from datetime import date

from pyspark.sql import DataFrameWriter

from fareloom.plans.context import run_stages
from fareloom.sources.reader import FolderSources
from fareloom.sources.tables import PAYMENT_FILES
from fareloom.warehouse import stages
from fareloom.warehouse.tables import FACT_PAYMENTS
from tests.support import at, bag, make_partial_df
from tests.test_scale import get_executed_plan


def test_numbered_payments_are_written_without_a_shuffle(
    spark, tmp_path, warehouse, monkeypatch
):
    sources = FolderSources(spark, tmp_path)
    original_parquet = DataFrameWriter.parquet
    plans = []
    files = [
        (f"f{day}", at(f"03-0{day} 09:00"), f"{at('01:00')}\t1\t5") for day in (5, 4)
    ]
    files_df = make_partial_df(
        spark, PAYMENT_FILES, "file_name modified_at body", files
    )
    files_df.write.parquet(sources.path(PAYMENT_FILES))

    def spy_parquet(writer, path):
        if f"/{FACT_PAYMENTS.name}/" in path:
            plans.append(get_executed_plan(writer._df).toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    run_stages(sources, warehouse, [stages.fact_payments])
    assert len(plans) == 1 and "Exchange" not in plans[0]
    stored_df = warehouse.read(FACT_PAYMENTS).select("transaction_id", "load_date")
    assert bag(stored_df) == bag([(1, date(2024, 3, 4)), (2, date(2024, 3, 5))])
