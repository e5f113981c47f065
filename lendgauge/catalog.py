"""Discovery of reports, jobs and streams by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from lendgauge import plans, reports, streaming


def _is_command(name: str, member: object, module_name: str) -> bool:
    if (
        name.startswith("_")
        or not inspect.isfunction(member)
        or member.__module__ != module_name
    ):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that take (spark, data_dir) and return a DataFrame, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, reports, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_command(name, member, module.__name__)
    }
