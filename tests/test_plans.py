"""Physical plans keep the work in the JVM and use the intended strategies."""
from starling.plans import summaries as summary_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = summary_jobs.min_temperature_by_station(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(element), EqualTo(element,TMIN)" in text
    assert "ReadSchema: struct<station_id:string,element:string,value:int>" in text
