"""The list of jobs, and the SQL statements that define their results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from touchline.plans.load import jobs as load
from touchline.plans.maintenance import jobs as maintenance
from touchline.plans.models import jobs as models
from touchline.plans.quality import jobs as quality
from touchline.plans.ratings import jobs as ratings
from touchline.plans.reports import jobs as reports
from touchline.plans.sketches import jobs as sketches
from touchline.plans.teams import jobs as teams
from touchline.streaming import jobs as streaming


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that these modules define, by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    load, maintenance, quality, reports, ratings, teams, models, sketches, streaming
)


@cache
def sql_files() -> dict[str, Path]:
    """Find the statements, each of which lies in ``sql/`` beside the code that computes the same."""
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def get_sql_definition(name: str) -> str:
    """Return DuckDB SQL for a result, over the input tables by their names.

    These statements say what a job returns in the plainest way, with no regard for scale. One can
    build on others by naming them in a ``-- uses:`` line; those are put in front as a WITH clause.
    """
    bodies: dict[str, str] = {}

    def gather(part: str) -> None:
        text = sql_files()[part].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", text, flags=re.MULTILINE):
            for used in line.split(", "):
                gather(used)
        bodies.setdefault(part, text)

    gather(name)
    steps = ",\n".join(f"{part} AS (\n{body})" for part, body in bodies.items())
    return f"WITH {steps}\nSELECT * FROM {name}"
