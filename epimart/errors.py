"""User-facing exceptions raised by jobs."""


class JobError(Exception):
    """Base exception for failures that stop a job."""


class MissingInputError(JobError):
    """Raised when a required snapshot, file, column or setting is missing."""


class CheckFailedError(JobError):
    """Raised when one or more data quality checks fail; `findings` lists all violations."""

    def __init__(self, findings: list[str]):
        super().__init__("; ".join(findings))
        self.findings = findings
