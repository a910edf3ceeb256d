"""Spark jobs that turn bank exports, play histories and contact lists into clean tables."""

from tallyhouse.operators.rules import Rule, RuleSet
from tallyhouse.plans.ledger.reports import monthly_category_report
from tallyhouse.plans.ledger.warehouse import LedgerWarehouse
from tallyhouse.scratch import release_scratch
from tallyhouse.session import build_session
from tallyhouse.sources.statements import Layout
from tallyhouse.sources.tables import Database

__version__ = "0.1.0"

__all__ = [
    "Database",
    "Layout",
    "LedgerWarehouse",
    "Rule",
    "RuleSet",
    "build_session",
    "monthly_category_report",
    "release_scratch",
]
