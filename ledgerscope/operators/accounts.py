"""Account selections from the account export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.sources.schemas import ACCOUNT_COLUMNS
from ledgerscope.sources.tables import trim_text

USER, BAKER, CONTRACT, GHOST = 0, 1, 2, 3


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """The 27 kept columns with text trimmed of surrounding white space."""
    return trim_text(accounts.select(*ACCOUNT_COLUMNS))


def baker_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts of type 1; a null type is not a baker."""
    return clean_accounts(accounts).where(F.col("account_type") == BAKER)


def non_baker_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with a known type other than 1; a null type is in neither this table nor the baker table."""
    return clean_accounts(accounts).where(F.col("account_type") != BAKER)


def user_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("account_type") == USER).select("id")


def baker_ids(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("account_type") == BAKER).select("id")


def known_accounts(accounts: DataFrame) -> DataFrame:
    """Ids of accounts whose type is known."""
    return accounts.where(F.col("account_type").isNotNull()).select("id")


def account_vertices(accounts: DataFrame) -> DataFrame:
    """Vertex table ``id, balance`` of non-baker accounts (the stored balance, shown for information)."""
    return non_baker_accounts(accounts).select("id", "balance")


def all_account_ids(bakers: DataFrame, others: DataFrame) -> DataFrame:
    """Distinct ids of each side, then their bag union."""
    return bakers.select("id").distinct().unionByName(others.select("id").distinct())
