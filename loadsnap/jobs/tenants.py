"""Refresh of several tenants in one run, each with its own tables, business keys and output root.

Tenants are refreshed one after the other, each as ``refresh_tenant`` does it alone. Before anything of a
tenant is written, its tables are checked for the columns that the snapshots need. A tenant that fails this
check, or fails later, keeps the files that it published before, and the others go on.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loadsnap.jobs.tenant import refresh_tenant
from loadsnap.plans.entities import ENTITIES
from loadsnap.sinks.files import read_text
from loadsnap.sources.tables import TableSource

log = logging.getLogger(__name__)

REPORT = "tenant string, entity string, published boolean, input_rows long, current_rows long, problem string"


@dataclass(frozen=True)
class Tenant:
    """Where a tenant's tables are (``input_root`` or ``database``) and where its snapshots go.

    ``keys`` names the business keys of entities that differ from the usual ones.
    """

    name: str
    output_root: str
    input_root: str | None = None
    database: str | None = None
    prefix: str = "input_"
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)


def read_tenants(spark: SparkSession, path: str) -> list[Tenant]:
    """Tenants from a JSON file: a list of objects with the fields of ``Tenant``."""
    return [Tenant(**entry) for entry in json.loads(read_text(spark, path))]


def input_problems(spark: SparkSession, tenant: Tenant, entities: Iterable[str]) -> list[str]:
    """The tables that the tenant lacks, and the columns that its tables lack."""
    source = TableSource(spark, tenant.input_root, tenant.database, tenant.prefix)
    problems = []
    for entity in entities:
        table = f"{tenant.prefix}{entity}"
        try:
            columns = {c.lower() for c in source.read(entity).columns}
        except AnalysisException as error:
            problems.append(f"{table} cannot be read ({error.getCondition()})")
            continue
        spec = ENTITIES[entity]
        needed = [spec.sources.get(c, c) for c in (*spec.columns, spec.version)]
        lacking = [c for c in needed if c.lower() not in columns]
        lacking += [c for c in tenant.keys.get(entity, ()) if c not in spec.columns]
        problems += [f"{table} lacks {c}" for c in lacking]
    return problems


def refresh_tenants(
    spark: SparkSession, tenants: Iterable[Tenant], entities: Iterable[str] | None = None
) -> DataFrame:
    """One row per tenant and entity: whether it was published, its counts, or the tenant's ``problem``."""
    names = list(entities or ENTITIES)
    rows = []
    for tenant in tenants:
        problem = "; ".join(input_problems(spark, tenant, names))
        if not problem:
            try:
                counts = refresh_tenant(
                    spark,
                    tenant.output_root,
                    tenant.input_root,
                    tenant.database,
                    tenant.prefix,
                    names,
                    keys=tenant.keys,
                ).collect()
                rows += [(tenant.name, r["entity"], True, r["input_rows"], r["current_rows"], None) for r in counts]
                continue
            except Exception as error:  # whatever is wrong with one tenant's data must not stop the others
                problem = str(error).split("\n")[0] or type(error).__name__
        log.warning("tenant %s is not published: %s", tenant.name, problem)
        rows += [(tenant.name, entity, False, None, None, problem) for entity in names]
    return spark.createDataFrame(rows, REPORT)
