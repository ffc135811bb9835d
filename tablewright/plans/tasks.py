"""Supervised learning tasks on labelled employees: attrition and salary prediction."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.models.features import FeatureLayout
from tablewright.plans.employees import (
    ATTRITION_INPUTS,
    LEFT,
    SALARY,
    SALARY_INPUTS,
    load_labelled_employees,
)
from tablewright.preparation.recipe import Preparation, Recipe
from tablewright.storage import materialize


@dataclass(frozen=True)
class Task:
    """The feature layout and ``label`` expression for training a model on a prepared table."""

    layout: FeatureLayout
    label: Column

    def labelled(self, prepared: DataFrame) -> DataFrame:
        return self.layout.examples(prepared, "employee_id", self.label)

    def unlabelled(self, prepared: DataFrame) -> DataFrame:
        return self.layout.examples(prepared, "employee_id")


def attrition_task(prepared: DataFrame, preparation: Preparation) -> Task:
    """Define the classification task that predicts whether an employee left."""
    layout = FeatureLayout.of(
        prepared, preparation.indicators, ("employee_id", "attrition")
    )
    positive_code = preparation.labels.learned["attrition"].code_of(LEFT)
    return Task(layout, col("attrition").eqNullSafe(positive_code))


def salary_task(prepared: DataFrame, preparation: Preparation) -> Task:
    """Define the regression task that predicts the imputed and capped salary."""
    layout = FeatureLayout.of(prepared, preparation.indicators, ("employee_id", SALARY))
    return Task(layout, col(SALARY))


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training examples, with the preparation and task that produced them."""

    preparation: Preparation
    task: Task
    examples: DataFrame

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        recipe: Recipe,
        task_factory: Callable[[DataFrame, Preparation], Task],
    ) -> Self:
        preparation = recipe.fit(labelled_df)
        prepared = preparation.for_models(labelled_df)
        task = task_factory(prepared, preparation)
        return cls(preparation, task, materialize(task.labelled(prepared)))


def build_attrition_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(
        load_labelled_employees(spark, data_dir), ATTRITION_INPUTS, attrition_task
    )


def build_salary_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(
        load_labelled_employees(spark, data_dir), SALARY_INPUTS, salary_task
    )
