"""Settings and input datasets shared by all marketing-mix plans."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyloom.marketing.coefficients import Coefficients
from tallyloom.marketing.panel import current_weeks, filled_weeks
from tallyloom.marketing.returns import media_spend
from tallyloom.marketing.settings import MixSettings
from tallyloom.project import Project, Source
from tallyloom.sources.reports import Report, Tables


class MixProject(Project):
    """A project configured by the ``marketing_mix`` config section."""

    def __init__(self, spark: SparkSession, source: Source):
        super().__init__(spark, source)
        self.settings = MixSettings.parse(self.config.section("marketing_mix"))
        self.roles = self.settings.roles

    def weeks(self) -> DataFrame:
        """Load the panel, deduplicated to the latest record per market and week."""
        return current_weeks(self.catalog.load("raw/panel"), self.roles)

    def filled_weeks(self) -> DataFrame:
        """Load the deduplicated panel with missing values imputed."""
        return filled_weeks(self.weeks(), self.roles)

    def coefficients(self) -> Coefficients:
        """Load the supplied coefficients for the log-log model of units sold."""
        tables = self.catalog.load("raw/shared_coefficients"), self.catalog.load(
            "raw/market_coefficients"
        )
        return Coefficients.from_tables(self.roles, *tables)

    def priors(self, name: str) -> DataFrame:
        """Load a priors table saved under the run name."""
        return self.catalog.load("priors", name=f"{self.settings.run_name}/{name}")

    def save_priors(self, name: str, priors_df: DataFrame) -> None:
        """Save a model-generated or manually defined priors table under the run name."""
        self.catalog.save(priors_df, "priors", name=f"{self.settings.run_name}/{name}")

    def spend(self) -> DataFrame:
        """Load spend per media channel and date."""
        return media_spend(self.catalog.load("raw/spend"), self.roles.media)

    def write_stage(
        self, stage: str, tables: Tables, metadata: Mapping[str, Any] | None = None
    ) -> Report:
        """Write a stage's tables as a report under the run name."""
        return self.write_report(f"{self.settings.run_name}/{stage}", tables, metadata)

    def stage(self, stage: str) -> Report:
        """Open a stage's report saved under the run name."""
        return self.report(f"{self.settings.run_name}/{stage}")
