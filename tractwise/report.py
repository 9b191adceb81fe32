"""Run reporting: per-step metrics, warnings and errors."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

log = logging.getLogger("tractwise")


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Earlier stages are complete, and the cause is chained."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"Stage '{stage}' failed")
        self.stage = stage


class Finding(NamedTuple):
    """A non-fatal warning or error reported during a run."""

    step: str
    severity: str
    message: str


@dataclass
class Report:
    """Collects metrics and findings, logging each as it is added."""

    figures: dict[str, dict[str, Any]] = field(default_factory=dict)
    findings: list[Finding] = field(default_factory=list)
    _steps: list[str] = field(default_factory=list, repr=False)

    def record(self, step: str, /, **figures: Any) -> None:
        """Record metrics, such as counts or totals, for ``step``."""
        self.figures.setdefault(step, {}).update(figures)
        self._steps.append(step)
        log.info(
            "%s: %s",
            step,
            ", ".join(f"{name}={value}" for name, value in figures.items()),
        )

    def warn(self, step: str, message: str) -> None:
        """Record a warning about a suspicious result."""
        self.findings.append(Finding(step, "warning", message))
        log.warning("%s: %s", step, message)

    def error(self, step: str, message: str) -> None:
        """Record an error for skipped input or a failed check."""
        self.findings.append(Finding(step, "error", message))
        log.error("%s: %s", step, message)

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Record the row counts a pipeline stage writes, or raise ``StageFailedError`` if it fails."""
        start_index = len(self._steps)
        try:
            yield
        except Exception as error:
            raise StageFailedError(name) from error
        tables = [
            step for step in self._steps[start_index:] if "rows" in self.figures[step]
        ]
        self.record(
            f"stage/{name}", **{step: self.figures[step]["rows"] for step in tables}
        )

    def messages(self, severity: str) -> list[str]:
        """Return the messages of all findings with the given severity."""
        return [
            finding.message for finding in self.findings if finding.severity == severity
        ]


def validate_choices(
    label: str, selected: Iterable[str], allowed: Iterable[str]
) -> None:
    """Raise ``ValueError`` if a selected name is not allowed, so typos fail before any work starts."""
    allowed = list(allowed)
    if unknown := [name for name in selected if name not in allowed]:
        raise ValueError(
            f"Unknown {label}: {', '.join(unknown)}. Choose from {', '.join(allowed)}."
        )
