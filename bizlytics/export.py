"""Run one named report with parameters and write its rows to a folder.

Each run lands in ``<out>/<report>/<params>``, where ``<params>`` spells the
parameters (sorted by name) plus a short digest of them. Running the same
report with the same parameters again replaces that folder; other reports
and other parameter sets stay untouched. The rows are written by the
executors as Parquet through Spark's commit protocol, so a lost executor
never leaves a half-written result behind.

Command line::

    python -m bizlytics.export --report names_top_ranked --data /data/tables \\
        --out /data/reports --param sex=M --param k=20
"""

from __future__ import annotations

import argparse
import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from bizlytics.plans import delivery, games, inventory, loyalty, names
from bizlytics.session import job_home
from bizlytics.sources.tables import TableFolder


@dataclass(frozen=True)
class Report:
    """A report over a data folder and the parameters it accepts (name to
    type); a parameter left out takes the report's default."""
    run: Callable[..., DataFrame]
    params: dict[str, type] = field(default_factory=dict)


REPORTS: dict[str, Report] = {
    "delivery_customer_revenue": Report(
        lambda t, **p: delivery.customer_revenue(t.meals, t.delivery_orders, **p), {"user": int}),
    "delivery_weekly_revenue": Report(
        lambda t, **p: delivery.weekly_revenue(t.meals, t.delivery_orders, **p), {"month": str}),
    "delivery_top_cost_meals": Report(
        lambda t, **p: delivery.top_cost_meals(t.meals, t.meal_stock, **p), {"k": int}),
    "delivery_eatery_profit": Report(
        lambda t: delivery.eatery_profit(t.meals, t.delivery_orders, t.meal_stock)),
    "delivery_eatery_monthly_cost": Report(
        lambda t, **p: delivery.eatery_monthly_cost(t.meals, t.meal_stock, **p), {"after": str}),
    "delivery_top_users": Report(
        lambda t, **p: delivery.top_users(t.delivery_orders, **p), {"month": str, "k": int}),
    "delivery_revenue_histogram": Report(
        lambda t, **p: delivery.revenue_histogram(t.meals, t.delivery_orders, **p), {"digits": int}),
    "meal_sales_top": Report(
        lambda t, **p: inventory.sales_top(t.meals, t.delivery_orders, **p), {"k": int}),
    "user_profit_top": Report(
        lambda t, **p: inventory.profit_top(t.meals, t.delivery_orders, **p), {"k": int}),
    "loyalty_points": Report(
        lambda t, **p: loyalty.points(t.diner_sales, t.diner_menu, **p), {"rate": int, "bonus": str}),
    "names_top_ranked": Report(
        lambda t, **p: names.top_ranked(t.baby_names, **p), {"sex": str, "k": int}),
    "names_recent_by_suffix": Report(
        lambda t, **p: names.recent_by_suffix(t.baby_names, **p),
        {"sex": str, "after": int, "pattern": str}),
    "names_cumulative": Report(
        lambda t, **p: names.cumulative(t.baby_names, **p), {"name": str}),
    "games_top_sports": Report(
        lambda t, **p: games.top_sports(t.game_results, **p), {"k": int}),
    "games_multi_gold_athletes": Report(
        lambda t, **p: games.multi_gold_athletes(t.game_results, t.athletes, **p),
        {"min_golds": int}),
    "games_youth_medals": Report(
        lambda t, **p: games.youth_medals(t.game_results, t.athletes, **p), {"age": int}),
}


def typed_params(report: str, params: dict[str, object] | None) -> dict[str, object]:
    """Check parameter names against the report and convert text values."""
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; known: {', '.join(sorted(REPORTS))}")
    accepted = REPORTS[report].params
    out = {}
    for key, value in (params or {}).items():
        if key not in accepted:
            raise ValueError(f"report {report!r} takes no parameter {key!r}; "
                             f"it takes: {', '.join(sorted(accepted)) or 'none'}")
        out[key] = accepted[key](value)
    return out


def run_folder(params: dict[str, object]) -> str:
    """Folder name for one parameter set: readable, and unique by digest."""
    spelled = ",".join(f"{k}={params[k]}" for k in sorted(params))
    digest = hashlib.sha1(spelled.encode()).hexdigest()[:10]
    readable = re.sub(r"[^A-Za-z0-9_.=,-]", "_", spelled)[:80]
    return f"{readable}-{digest}" if readable else f"defaults-{digest}"


def export_report(spark: SparkSession, report: str, data: str, out: str,
                  params: dict[str, object] | None = None) -> str:
    """Run ``report`` over the tables in ``data`` and write its rows below
    ``out``, replacing an earlier run with the same parameters. Returns the
    folder written."""
    typed = typed_params(report, params)
    rows = REPORTS[report].run(TableFolder(spark, data), **typed)
    path = f"{out.rstrip('/')}/{report}/{run_folder(typed)}"
    rows.write.mode("overwrite").parquet(path)
    return path


def export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the busiest users of September 2018 (top 5) from ``folder`` into
    the shared work folder and return the rows as written."""
    out = f"{job_home(spark, 'report_export', folder)}/reports"
    path = export_report(spark, "delivery_top_users", folder, out, {"month": "2018-09", "k": "5"})
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one report and write its rows.")
    parser.add_argument("--report", required=True, choices=sorted(REPORTS))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", required=True, help="root folder of exported reports")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    from bizlytics.session import build_session
    spark = build_session()
    print(export_report(spark, args.report, args.data, args.out, params))


if __name__ == "__main__":
    main()
