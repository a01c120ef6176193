"""Ranked air and road freight routes for every market of a carrier's network, computed with Spark."""

from freightpaths.config import RoutingConfig
from freightpaths.plans.publish import GuideOutputs, publish_guide
from freightpaths.plans.run import NoPathsError, Run
from freightpaths.sources.inputs import Inputs

__all__ = [
    "GuideOutputs",
    "Inputs",
    "NoPathsError",
    "RoutingConfig",
    "Run",
    "publish_guide",
]
