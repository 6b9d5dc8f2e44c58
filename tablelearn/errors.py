"""Exception types that callers may want to handle separately."""


class MissingColumns(ValueError):
    """An input is missing a required column."""


class TooManyCategories(ValueError):
    """A label or categorical column exceeds the model's cardinality limit."""


class NothingToLearn(ValueError):
    """The training set is empty or has too few classes."""


class ModelNotFound(FileNotFoundError):
    """No saved model was found in the directory."""


class BadSetting(ValueError):
    """A job was given an invalid configuration value."""
