"""The forecast itself: newest observations, whose outcome isn't known yet, scored by a saved classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule import settings as S
from canicule.functions.cyclical import add_day_of_year_cycle
from canicule.models.bundle import ClassifierBundle
from canicule.operators.labels import future_value_column
from canicule.operators.thresholds import cell_month_threshold_column
from canicule.plans.extraction import read_observations


def newest_rows(obs: DataFrame, steps: int = S.LEAD_STEPS, q: float = S.PERCENTILE) -> DataFrame:
    """Each cell's last ``steps`` observations (all, if it has fewer), with features and threshold.

    These are the rows that the classifiers' preparation leaves out, because nothing lies
    ``steps`` rows later. Thresholds come from all rows of the cell and month, as there.
    """
    rows = add_day_of_year_cycle(obs, 366).withColumns(
        {"later": future_value_column("date", steps), "hw_threshold": cell_month_threshold_column(q)}
    )
    return rows.where(F.col("later").isNull()).drop("later")


def outlook(spark: SparkSession, observations_dir: str, model_path: str) -> DataFrame:
    """Probability that each newest observation is followed by a heatwave day.

    Reads the table that ``run_extraction`` wrote and the model that ``run_experiment`` saved;
    nothing is extracted or fitted. Features and scaling are the saved model's own.
    """
    scored = ClassifierBundle.load(spark, model_path).transform(newest_rows(read_observations(spark, observations_dir)))
    return scored.select(*S.OBSERVATION_KEY, "temperature_celsius", "hw_threshold", "proba_heatwave", "pred_heatwave")
