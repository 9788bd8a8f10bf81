"""DuckDB reference query that defines the expected output of the k-NN neighbour count search for the tests."""

from liftwatch.plans.shared_sql import FLOW_TESTS, RATE_FEATURES, expand_template

_SQUARED_DISTANCE = expand_template("(a.@ - b.@) * (a.@ - b.@)", RATE_FEATURES, " + ")

NEIGHBOUR_COUNT_SEARCH = f"""
    with tests as (
        select * from {FLOW_TESTS} where {expand_template("@ is not null", (*RATE_FEATURES, "observed_rate"), " and ")}),
    nearest as (
        select a.log_id, a.observed_rate, min_by(b.observed_rate, ({_SQUARED_DISTANCE}, b.log_id), 15) as rates
        from tests a join tests b on a.well <> b.well group by all),
    scores as (
        select k, count(miss) as n, avg(abs(miss)) as mae, sqrt(avg(miss * miss)) as rmse,
            1 - sum(miss * miss) / nullif(n * var_pop(observed_rate), 0) as r2
        from (
            select *, list_avg(rates[:k]) - observed_rate as miss
            from (select unnest([1, 3, 5, 9, 15]) as k) left join nearest on true)
        group by k)
    select *, rmse is not null and row_number() over (order by rmse, k) = 1 as best from scores"""
