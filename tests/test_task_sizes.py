"""Large tables are shared by more tasks, so that none holds too many rows."""

from __future__ import annotations

from retail_marts import session
from retail_marts.plans import staging


def test_staging_uses_more_tasks_for_more_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    rows = spark.range(1000).selectExpr(
        "id store_id", "id department_id", "date'2022-01-07' department_date", "cast(1 as decimal(18,2)) weekly_sales", "false is_holiday",
        "timestamp_ntz'2022-01-08 00:00:00' insert_dts", "timestamp_ntz'2022-01-08 00:00:00' update_dts", "'a.csv' source_file_name", "id source_file_row_number",
    )
    staging.stage_department(rows).explain()
    assert "101), REPARTITION_BY_NUM" in capsys.readouterr().out
