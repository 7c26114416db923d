"""Exceptions for failures that job operators can act on."""


class KeepwatchError(Exception):
    """Base class for all keepwatch exceptions."""


class ConfigurationError(KeepwatchError):
    """The SparkSession is missing a required configuration setting."""


class SourceNotFoundError(KeepwatchError, FileNotFoundError):
    """An input path does not exist."""


class StoreNotFoundError(KeepwatchError, FileNotFoundError):
    """Nothing has been published to the store path yet."""


class TableNotFoundError(KeepwatchError, LookupError):
    """The store exists, but the requested table is missing or incomplete."""


class ModelNotFoundError(KeepwatchError, FileNotFoundError):
    """No model has been saved under the requested name."""


class UserNotFoundError(KeepwatchError, LookupError):
    """The user ID is not in the clean users table."""


class ValidationError(KeepwatchError, ValueError):
    """The data failed validation and the job cannot continue."""


class MissingColumnsError(ValidationError):
    """A table is missing required columns."""


class NoUsableRulesError(ValidationError):
    """No business rules source returned a valid JSON object."""


class TrainingDataError(ValidationError):
    """The training data is insufficient or unsuitable for the requested model."""
