"""Exceptions raised by input validation and audits."""


class InvalidInputError(ValueError):
    """Raised when an input table or file cannot be used."""


class AuditFailedError(ValueError):
    """Raised when the balances of two ledgers do not reconcile."""

    def __init__(self, message: str, mismatches: int = 0):
        super().__init__(message)
        self.mismatches = mismatches
