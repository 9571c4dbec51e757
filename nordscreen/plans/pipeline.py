"""The whole chain from landing tables to the screen, as lazily built DataFrames.

A :class:`Pipeline` holds one logical plan per stage; asking for a stage
builds it (and the stages it needs) once, so queries that combine several
stages share the same plan objects and Spark can reuse their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordscreen.config import ScreenParams, bind_inputs
from nordscreen.operators import prices as P
from nordscreen.operators import screen as S
from nordscreen.operators import universe as U
from nordscreen.operators.ratios import RatioParse, ratio_panel
from nordscreen.operators.statements import StatementParse, statement_panel
from nordscreen.sources.tables import Landing


class Pipeline:
    """Stages of one run over a directory of landing tables."""

    def __init__(self, spark: SparkSession, base_dir: str, params: ScreenParams = ScreenParams(),
                 landing: Landing | None = None, inputs: dict[str, tuple[str, str]] | None = None):
        self.spark = spark
        self.params = params
        self.landing = landing or Landing(spark, base_dir)
        self.ratio_inputs, self.statement_inputs = bind_inputs(inputs)

    def with_table_of(self, other: Pipeline, table: str) -> Pipeline:
        """This pipeline with one landing table, and what is parsed from it, as ``other`` has it."""
        def holder(name: str) -> Pipeline:
            return other if name == table else self

        mixed = Pipeline(self.spark, self.landing.base_dir, self.params, Landing(self.spark, self.landing.base_dir))
        mixed.ratio_inputs, mixed.statement_inputs = self.ratio_inputs, self.statement_inputs
        for name in ("listing_files", "daily_prices"):
            setattr(mixed.landing, name, getattr(holder(name).landing, name))
        mixed.ratios = holder("ratio_payloads").ratios
        mixed.statements = holder("statement_payloads").statements
        return mixed

    # ------------------------------------------------------------ universe
    @cached_property
    def universe(self) -> DataFrame:
        return U.listing_universe(self.landing.listing_files, self.params.benchmark)

    @cached_property
    def pairs(self) -> DataFrame:
        return U.symbol_to_ticker(self.universe)

    @cached_property
    def symbols(self) -> DataFrame:
        return U.universe_symbols(self.universe)

    # ------------------------------------------------------------ prices
    @cached_property
    def window(self) -> DataFrame:
        return P.year_end_window(self.landing.daily_prices, self.symbols, self.params)

    @cached_property
    def eoy(self) -> DataFrame:
        return P.year_end_price(self.window)

    @cached_property
    def returns(self) -> DataFrame:
        return P.annual_return(self.eoy, self.symbols, self.params)

    @cached_property
    def winners(self) -> DataFrame:
        return P.benchmark_winner(self.returns, self.params)

    @cached_property
    def price_panel(self) -> DataFrame:
        return P.price_panel(P.winner_flags(self.returns, self.params), self.pairs)

    # ------------------------------------------------------------ fundamentals
    @cached_property
    def ratios(self) -> RatioParse:
        return RatioParse(self.landing.ratio_payloads)

    @cached_property
    def statements(self) -> StatementParse:
        return StatementParse(self.landing.statement_payloads)

    @cached_property
    def ratio_facts(self) -> DataFrame:
        return self.ratios.facts()

    @cached_property
    def ratio_panel(self) -> DataFrame:
        return ratio_panel(self.ratio_facts, self.params.year_basis, self.ratio_inputs)

    @cached_property
    def statement_panel(self) -> DataFrame:
        return statement_panel(self.statements, self.params.year_basis, self.statement_inputs)

    @cached_property
    def rejects(self) -> DataFrame:
        return self.ratios.rejects().unionByName(self.statements.rejects())

    # ------------------------------------------------------------ panel and screen
    @cached_property
    def combined(self) -> DataFrame:
        return S.combined_panel(self.ratio_panel, self.price_panel, self.statement_panel, self.statements.currencies())

    @cached_property
    def screen(self) -> DataFrame:
        return S.screen(self.combined)

    def exchanges(self) -> DataFrame:
        """(ticker, exchange) of every listed ticker, once per exchange."""
        from nordscreen.functions import exchange_of

        return (self.universe.filter(F.col("ticker").isNotNull())
                .select("ticker", exchange_of(F.col("source")).alias("exchange"))
                .filter(F.col("exchange").isNotNull()).distinct())
