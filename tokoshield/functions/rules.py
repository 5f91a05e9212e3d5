"""The fraud rules, as Column expressions.

A rule is a label plus a boolean Column built from an order's fields. The
default rule list, in the order its labels are reported:

* ``outside_indonesia``         the order country is not the home country
                                (a missing country fires);
* ``foreign_card_in_id``        a credit or debit card whose issuing country is
                                not home (missing fires), used from home;
* ``high_qty_on_exp_products``  quantity > 5 and order total > 100,000,000,
                                both strict;
* ``vpn_or_proxy``              the VPN or proxy flag is true (missing is false).

Text compares exactly: 'id' and ' ID' are not 'ID'. Rules never return null,
so an order with missing fields is scored, not dropped. Custom rule lists
can be passed wherever the defaults are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAUDS = "frauds"
GENUINE = "genuine"


@dataclass(frozen=True)
class RuleConfig:
    home_country: str = "ID"
    card_methods: tuple[str, ...] = ("credit_card", "debit_card")
    high_qty_threshold: int = 5
    high_amount_threshold: int = 100_000_000


@dataclass(frozen=True)
class OrderFields:
    """Where each field a rule reads lives in the input DataFrame."""
    country: Column
    method: Column
    card_country: Column
    quantity: Column
    amount_numeric: Column
    is_vpn: Column = field(default_factory=lambda: F.lit(None).cast("boolean"))
    is_proxy: Column = field(default_factory=lambda: F.lit(None).cast("boolean"))


def event_fields() -> OrderFields:
    """Fields of a decoded order event (nested ``payment`` struct)."""
    return OrderFields(
        country=F.col("country"), method=F.col("payment.method"),
        card_country=F.col("payment.card_country"), quantity=F.col("quantity"),
        amount_numeric=F.col("amount_numeric"), is_vpn=F.col("is_vpn"),
        is_proxy=F.col("is_proxy"))


def stored_order_fields() -> OrderFields:
    """Fields of a stored order row, which keeps no network flags."""
    return OrderFields(
        country=F.col("country_code"), method=F.col("payment_method"),
        card_country=F.col("card_country"), quantity=F.col("quantity"),
        amount_numeric=F.col("amount_numeric"))


@dataclass(frozen=True)
class FraudRule:
    label: str
    condition: Callable[[OrderFields, RuleConfig], Column]

    def fires(self, fields: OrderFields, config: RuleConfig) -> Column:
        return F.coalesce(self.condition(fields, config), F.lit(False))


def _outside_home(f: OrderFields, c: RuleConfig) -> Column:
    return ~f.country.eqNullSafe(F.lit(c.home_country))


def _foreign_card_at_home(f: OrderFields, c: RuleConfig) -> Column:
    return (F.coalesce(f.method.isin(*c.card_methods), F.lit(False))
            & ~f.card_country.eqNullSafe(F.lit(c.home_country))
            & f.country.eqNullSafe(F.lit(c.home_country)))


def _high_quantity_expensive(f: OrderFields, c: RuleConfig) -> Column:
    return (f.quantity > c.high_qty_threshold) & (f.amount_numeric > c.high_amount_threshold)


def _vpn_or_proxy(f: OrderFields, c: RuleConfig) -> Column:
    return F.coalesce(f.is_vpn, F.lit(False)) | F.coalesce(f.is_proxy, F.lit(False))


# The detector's rules and their labels, in reporting order.
DEFAULT_RULES: tuple[FraudRule, ...] = (
    FraudRule("outside_indonesia", _outside_home),
    FraudRule("foreign_card_in_id", _foreign_card_at_home),
    FraudRule("high_qty_on_exp_products", _high_quantity_expensive),
    FraudRule("vpn_or_proxy", _vpn_or_proxy),
)

NETWORK_RULE_LABELS = ("vpn_or_proxy",)


def fired_labels(fields: OrderFields, rules: Sequence[FraudRule] = DEFAULT_RULES,
                 config: RuleConfig = RuleConfig()) -> Column:
    """Array of the labels that fire, in rule order (empty when none fires)."""
    return F.array_compact(F.array(*[
        F.when(rule.fires(fields, config), F.lit(rule.label)) for rule in rules]))


def status_of(labels: Column) -> Column:
    """'frauds' when any label fired, else 'genuine'."""
    return F.when(F.size(labels) > 0, F.lit(FRAUDS)).otherwise(F.lit(GENUINE))
