from cellwake.sources.files import Files
from cellwake.workspace import keeping_only_result, materialize


def test_job_deletes_only_its_own_intermediate_tables(spark):
    materialized = {}

    @keeping_only_result
    def duplicate_rows(df):
        materialized["inner"] = materialize(df.union(df))
        return materialized["inner"]

    @keeping_only_result
    def duplicate_and_count(df):
        materialized["outer"] = duplicate_rows(df)
        return materialized["outer"].groupBy().count()

    materialized["input"] = materialize(spark.range(5))
    materialized["result"] = duplicate_and_count(materialized["input"])
    remaining_tables = {
        name
        for name, df in materialized.items()
        if Files(spark).exists(df.inputFiles()[0])
    }
    assert (
        remaining_tables == {"input", "result"}
        and materialized["result"].first()[0] == 10
    )
