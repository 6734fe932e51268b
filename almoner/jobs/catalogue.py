"""Catalogue of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from almoner.jobs import (
    curation,
    identity,
    learning,
    loads,
    modelling,
    quality,
    reports,
    staging,
)

FAMILIES = (loads, staging, modelling, quality, curation, identity, reports, learning)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in FAMILIES for name in package.__all__
}
