"""Streaming claims jobs: status totals per payor, charge-to-claim matching, and overdue pending claim alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.claims import KNOWN_STATUSES, PENDING
from wardledger.functions.columns import all_not_null, any_null
from wardledger.functions.dates import text_date, utc_day
from wardledger.functions.money import MONEY_TOTAL_TYPE, as_doubles, text_money
from wardledger.functions.text import folded
from wardledger.model import CLAIMS, EXTRACT_DATE, HOSPITAL, TEXT, TRANSACTIONS, to_ddl
from wardledger.operators.frames import union_all
from wardledger.operators.live_totals import LiveTotals
from wardledger.operators.skew import lookup_join
from wardledger.operators.versions import (
    extract_order_window,
    get_ordering_columns,
    get_max_per_key,
)
from wardledger.sources.extracts import get_extract_dates
from wardledger.storage.scratch import cached, materialized
from wardledger.storage.table import ProgressMarker
from wardledger.storage.warehouse import Warehouse
from wardledger.streaming.job import (
    ExtractStreams,
    StreamJob,
    deduplicate_across_batches,
)

_STATUS_ORDERING_COLUMNS = get_ordering_columns(CLAIMS, ["claim_status"])


class PayorClaimStatus(StreamJob):
    """Maintains claim counts and payouts per hospital and payor. A claim update retracts its previous contribution."""

    name = "payor_claim_status"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        status = folded("claim_status")
        self.counts = {
            "total_claims": F.lit(1),
            **{
                f"{name}_claims": (status == name).cast("int")
                for name in KNOWN_STATUSES
            },
        }
        self.amounts = {
            "total_payout": text_money("paid_amount"),
            "pending_amount": F.when(status == PENDING, text_money("claim_amount")),
        }
        group_columns = [HOSPITAL, "payor_id"]
        schema = to_ddl(
            dict.fromkeys(group_columns, TEXT)
            | dict.fromkeys(self.counts, "bigint")
            | dict.fromkeys(self.amounts, MONEY_TOTAL_TYPE)
        )
        self.summary = LiveTotals(
            latest=warehouse.table(f"{self.name}_claims"),
            totals=warehouse.table(self.name).create(schema),
            key=CLAIMS.key,
            order=[EXTRACT_DATE, *_STATUS_ORDERING_COLUMNS],
            group=group_columns,
            measures=self.counts | self.amounts,
        )

    def watch(self, folder: str, **options: str) -> DataFrame:
        claims_df = ExtractStreams(self.spark, folder, **options).rows(CLAIMS)
        return claims_df.where(all_not_null(*CLAIMS.key)).select(
            *CLAIMS.key, *self.summary.order
        )

    def apply(self, batch_df: DataFrame, mark: ProgressMarker) -> None:
        self.summary.apply(
            get_max_per_key(batch_df, CLAIMS.key, self.summary.order), mark
        )

    def result(self) -> DataFrame:
        totals_df = self.summary.totals.read().where(F.col("total_claims") > 0)
        return totals_df.select(
            *self.summary.group, *self.counts, *as_doubles(*self.amounts)
        )


class ChargeClaimMatches(StreamJob):
    """Matches charges to the claims filed for them within `filing_days` of service. Either side may arrive first."""

    name = "charge_claim_matches"

    _CHARGE = {HOSPITAL: TEXT, "transaction_id": TEXT, "service_day": "date"}
    _FILING = {
        HOSPITAL: TEXT,
        "transaction_id": TEXT,
        "claim_id": TEXT,
        "claim_date": "date",
    }

    def __init__(self, warehouse: Warehouse, filing_days: int = 30) -> None:
        super().__init__(warehouse)
        self.filing_days = filing_days
        self.charges = self.table_by_id(
            f"{self.name}_charges", to_ddl(self._CHARGE), TRANSACTIONS.id
        )
        self.filings = self.table_by_id(
            f"{self.name}_filings", to_ddl(self._FILING), TRANSACTIONS.id
        )
        self.matches = warehouse.table(self.name).create(
            to_ddl(self._CHARGE | self._FILING | {"days_to_file": "int"})
        )

    def watch(self, folder: str, **options: str) -> DataFrame:
        """Union charges that have a claim ID and claim filings into one stream. Only charges have a `service_day`."""
        streams = ExtractStreams(self.spark, folder, **options)
        charges_df = (
            streams.rows(TRANSACTIONS)
            .where(F.isnotnull("claim_id"))
            .select(*TRANSACTIONS.key, utc_day("service_date").alias("service_day"))
        )
        filings_df = (
            streams.rows(CLAIMS)
            .withColumn("claim_date", text_date("claim_date"))
            .select(*self._FILING)
        )
        return union_all(
            df.where(all_not_null(*df.columns)) for df in (charges_df, filings_df)
        )

    def apply(self, batch_df: DataFrame, mark: ProgressMarker) -> None:
        """Join new rows on each side to the other side's new and stored rows for the same transactions."""
        is_charge = F.isnotnull("service_day")
        with (
            cached(batch_df),
            deduplicate_across_batches(
                self.charges, batch_df.where(is_charge).select(*self._CHARGE), mark
            ) as new_charges_df,
            deduplicate_across_batches(
                self.filings, batch_df.where(~is_charge).select(*self._FILING), mark
            ) as new_filings_df,
        ):
            old_charges_df = self.charges.lookup(
                new_filings_df.select(*TRANSACTIONS.key)
            ).withColumn("old_charge", F.lit(True))
            old_filings_df = self.filings.lookup(
                new_charges_df.select(*TRANSACTIONS.key)
            ).withColumn("old_filing", F.lit(True))
            matches_df = self._match(
                union_all([new_filings_df, old_filings_df]),
                union_all([new_charges_df, old_charges_df]),
            )
            self.matches.append(
                matches_df.where(any_null(["old_charge", "old_filing"])), mark
            )

    def result(self) -> DataFrame:
        """Return all matches, plus currently unmatched charges with null claim columns."""
        matches_df = self.matches.read()
        matched_charges_df = matches_df.select(*self._CHARGE).distinct()
        return union_all(
            [
                matches_df,
                self.charges.read().join(
                    matched_charges_df, list(self._CHARGE), "left_anti"
                ),
            ]
        )

    def _match(self, filings_df: DataFrame, charges_df: DataFrame) -> DataFrame:
        """Range-join filings to charges. A date bucket in the join key limits candidates to nearby dates."""

        def to_date_bucket(date_col: Column) -> Column:
            return F.floor(F.unix_date(date_col) / (self.filing_days + 1))

        service_day = F.col("service_day")
        buckets = F.sequence(
            to_date_bucket(service_day),
            to_date_bucket(F.date_add(service_day, self.filing_days)),
        )
        return (
            lookup_join(
                filings_df.withColumn("period", to_date_bucket(F.col("claim_date"))),
                charges_df.withColumn("period", F.explode(buckets)),
                [*TRANSACTIONS.key, "period"],
            )
            .withColumn("days_to_file", F.datediff("claim_date", service_day))
            .where(F.col("days_to_file").between(0, self.filing_days))
        )


class PendingClaimAlerts(StreamJob):
    """Emits one alert for each claim that an extract shows as pending for more than `max_pending_days`.

    Extracts must arrive in ascending order but may span micro-batches. An extract is complete once a later one
    begins or `finish_extract` is called. State is limited to the incomplete extract and the claims that can
    still become overdue, so the cost per batch doesn't grow with the history.
    """

    name = "pending_claim_alerts"

    def __init__(self, warehouse: Warehouse, max_pending_days: int = 60) -> None:
        super().__init__(warehouse)
        self.patience_days = max_pending_days
        alert_schema = "hospital_source string, claim_id string, alert_date date, payor_id string, days_pending bigint"
        self.alerts = self.table_by_id(self.name, alert_schema, CLAIMS.id)
        self.watched = warehouse.table(f"{self.name}_watched").create(
            to_ddl(
                dict.fromkeys([*CLAIMS.key, *_STATUS_ORDERING_COLUMNS], TEXT)
                | {EXTRACT_DATE: "date"}
            )
        )

    def watch(self, folder: str, **options: str) -> DataFrame:
        claims_df = ExtractStreams(self.spark, folder, **options).rows(CLAIMS)
        return claims_df.select(*CLAIMS.key, EXTRACT_DATE, *_STATUS_ORDERING_COLUMNS)

    def apply(self, batch_df: DataFrame, mark: ProgressMarker) -> None:
        if self.watched.has_reached(mark):
            return
        # Keep null-key rows, deduplicated per extract: they may be the only record of that extract's date.
        claims_df = self.watched.read().unionByName(batch_df)
        self._check(
            get_max_per_key(
                claims_df, [*CLAIMS.key, EXTRACT_DATE], _STATUS_ORDERING_COLUMNS
            ),
            mark,
        )

    def finish_extract(self) -> None:
        """Mark the latest extract as complete. Call this only while the stream is stopped."""
        self._check(self.watched.read(), None, newest_is_complete=True)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _check(
        self,
        deduplicated_df: DataFrame,
        mark: ProgressMarker | None,
        newest_is_complete: bool = False,
    ) -> None:
        """Emit alerts for all complete extracts and retain only the state that later extracts may need."""
        is_pending = all_not_null(*CLAIMS.key) & (folded("claim_status") == PENDING)
        interval_columns = {
            "replaced_on": F.lead(EXTRACT_DATE).over(extract_order_window(CLAIMS)),
            "pending_since": F.when(is_pending, text_date("claim_date")),
        }
        with materialized(deduplicated_df.withColumns(interval_columns)) as versions_df:
            extract_dates = get_extract_dates(versions_df)
            complete_dates = extract_dates if newest_is_complete else extract_dates[:-1]
            if complete_dates:
                candidates_df = versions_df.where(
                    self._has_waited_too_long(F.lit(complete_dates[-1]))
                )
                existing_alerts_df = self.alerts.read(
                    self.alerts.partitions_of(candidates_df)
                )
                self.alerts.append(
                    self._overdue(versions_df, complete_dates).join(
                        existing_alerts_df, CLAIMS.key, "left_anti"
                    )
                )
                can_become_overdue = F.isnull(
                    "replaced_on"
                ) & ~self._has_waited_too_long(F.lit(complete_dates[-1]))
                versions_df = versions_df.where(
                    (F.col(EXTRACT_DATE) > complete_dates[-1]) | can_become_overdue
                )
            self.watched.replace(versions_df, mark)

    def _has_waited_too_long(self, as_of_date: Column) -> Column:
        return F.datediff(as_of_date, "pending_since") > self.patience_days

    def _overdue(
        self, versions_df: DataFrame, extract_dates: Sequence[date]
    ) -> DataFrame:
        """Return one alert per claim, for the earliest of `extract_dates` on which its effective version was overdue."""

        def is_overdue_on(as_of_date: Column) -> Column:
            is_effective = (as_of_date >= F.col(EXTRACT_DATE)) & (
                F.isnull("replaced_on") | (as_of_date < F.col("replaced_on"))
            )
            return is_effective & self._has_waited_too_long(as_of_date)

        days_pending = F.datediff("alert_date", "pending_since").alias("days_pending")
        return (
            versions_df.where(F.isnotnull("pending_since"))
            .withColumn(
                "alert_date",
                F.array_min(F.filter(F.lit(list(extract_dates)), is_overdue_on)),
            )
            .where(F.isnotnull("alert_date"))
            .groupBy(*CLAIMS.key)
            .agg(F.min(F.struct("alert_date", "payor_id", days_pending)).alias("first"))
            .select(*CLAIMS.key, "first.*")
        )
