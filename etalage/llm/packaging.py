"""The corpus jobs give every executor this package, as other jobs with Python functions do."""

from etalage.packaging import share_package

__all__ = ["share_package"]
