"""Steps of corpus jobs are stored like those of all other jobs."""

from kontor.storage import saved, step_settings

__all__ = ["saved", "step_settings"]
