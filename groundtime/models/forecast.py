"""Forecast each airline's ground time as a recent level multiplied by weekly seasonality.

Ground time tracks fleet size, which changes slowly but jumps when aircraft move between airlines.
The level therefore weights recent days most, while seasonality is estimated from the full history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtime.operators.availability import MEASURES


def fit(
    gold: DataFrame, half_life_days: float = 21.0, prior_weeks: float = 2.0
) -> DataFrame:
    """Estimate a level and seven weekday factors for each measure, returning one row per airline.

    A day's weight in the level halves every `half_life_days`. Each factor is shrunk towards a prior
    of 1 with weight `prior_weeks`, so a short history cannot produce extreme values.
    """
    age_days = F.datediff(
        F.max("flight_date").over(Window.partitionBy("airline")), "flight_date"
    )
    estimates = []
    for measure in MEASURES:
        factors = [
            f"coalesce((try_divide(sum({measure}) filter (where weekday = {day}), avg({measure})) + {prior_weeks}D)"
            f" / (count_if(weekday = {day}) + {prior_weeks}D), 1)"
            for day in range(7)
        ]
        estimates += [
            F.expr(f"sum(weight * {measure}) / sum(weight) as {measure}_level"),
            F.expr(f"array({', '.join(factors)}) as {measure}_factors"),
        ]
    weighted = gold.withColumns(
        {
            "weight": F.pow(0.5, age_days / half_life_days),
            "weekday": F.weekday("flight_date"),
        }
    )
    return weighted.groupBy("airline").agg(*estimates)


def predict(model: DataFrame, airline_dates: DataFrame) -> DataFrame:
    """Add a forecast of each measure to rows of `flight_date` and `airline`. Unknown airlines are dropped."""
    forecasts = [
        f"{name}_level * {name}_factors[weekday(flight_date)] as forecast_{name}"
        for name in MEASURES
    ]
    return airline_dates.join(model, "airline").selectExpr(
        *airline_dates.columns, *forecasts
    )


def backtest(gold: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Return the last `horizon_days` of Gold with forecasts from a model trained on earlier days."""
    last_day = gold.agg(F.max("flight_date")).scalar()
    is_holdout = F.col("flight_date") > F.date_sub(last_day, horizon_days)
    return predict(fit(gold.filter(~is_holdout)), gold.filter(is_holdout))
