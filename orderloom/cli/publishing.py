"""Perform an authorized and audited action on a workspace of published versions."""

from __future__ import annotations

from argparse import ArgumentParser
from typing import Any

from orderloom.cli.request import Request
from orderloom.governance import access, workspace
from orderloom.governance.archiving import VersionArchive
from orderloom.governance.keys import SIGNING, get_configured_key
from orderloom.governance.versions import OrderSelection
from orderloom.plans.publishing import PublishingPipeline
from orderloom.sources.tables import ORDER_BATCHES, ORDERS

STEPS = {
    workspace.INITIALIZE: "Start the audit chain and, with --orders, store the source.",
    access.PUBLISH: "Publish a period as the next version, or each of --months in turn.",
    access.APPLY_BATCHES: "Apply named batches to the stored source.",
    access.LIST: "List all versions and the active one.",
    access.QUERY: "Verify a version, then export its rows and indicators.",
    access.VERIFY: "Check a version against its signed manifest, and decrypt its source copy.",
    access.COMPARE: "Summarize what changed from --earlier to --version.",
    access.RESTORE: "Make --version the active one.",
    access.AUDIT: "Export the audit chain.",
    access.CATALOG: "Show the schema, catalog and policy.",
    "arquivar": "Check a version, add it to --archive, and report on all archived versions.",
}


def add_options(parser: ArgumentParser) -> None:
    """Add the command-line options for all steps."""
    parser.add_argument("--store", required=True, help="the folder of the workspace")
    parser.add_argument(
        "--role", help=f"the caller's role: {', '.join(access.PERMISSIONS)}"
    )
    parser.add_argument(
        "--orders", help="the source orders, unless the workspace stores them"
    )
    parser.add_argument("--batches", help="named batches of new and changed orders")
    parser.add_argument("--start", help="first day to publish, as YYYY-MM-DD")
    parser.add_argument("--end", help="last day to publish, as YYYY-MM-DD")
    parser.add_argument(
        "--months", nargs="+", help="months to publish one by one, as YYYY-MM"
    )
    parser.add_argument(
        "--skip-invalid", action="store_true", help="leave invalid orders out"
    )
    parser.add_argument(
        "--version", help="the version to use; when reading, by default the active"
    )
    parser.add_argument("--earlier", help="the version to compare with")
    parser.add_argument(
        "--archive", help="the folder of an archive that workspaces share"
    )
    parser.add_argument(
        "--id", type=int, default=1, help="this workspace's number in the archive"
    )


def run(context: Request) -> Any:
    """Run the requested step and return the result to display."""
    pipeline = PublishingPipeline(context.location("store"))
    args = context.options
    role = args.role
    orders_df = context.rows_if_given("orders", ORDERS)
    match args.step:
        case workspace.INITIALIZE:
            return pipeline.workspace.initialize(orders_df)
        case access.PUBLISH if args.months:
            return pipeline.backfill(role, args.months, orders_df)
        case access.PUBLISH:
            period = context.period() if args.start or args.end else None
            return pipeline.workspace.publish(
                role, OrderSelection(period, args.skip_invalid), orders_df
            ).facts
        case access.APPLY_BATCHES:
            return pipeline.workspace.apply_batches(
                role, context.rows("batches", ORDER_BATCHES)
            )
        case access.LIST:
            return pipeline.workspace.list_versions(role).orderBy("versao")
        case access.QUERY:
            query_result = pipeline.workspace.consult(role, args.version)
            return {**query_result.indicators, "pasta": query_result.folder.path}
        case access.VERIFY:
            return pipeline.workspace.verify(role, args.version).facts
        case access.COMPARE:
            return pipeline.workspace.compare(role, args.earlier, args.version).report()
        case access.RESTORE:
            return pipeline.workspace.restore(role, args.version).name
        case access.AUDIT:
            return pipeline.workspace.export_audit(role).path
        case access.CATALOG:
            return pipeline.workspace.describe(role)
        case "arquivar":
            signing_key = get_configured_key(context.spark, SIGNING)
            archive = VersionArchive(context.location("archive"), signing_key)
            archive.add(args.id, pipeline.workspace.verify(role, args.version))
            return archive.report()
