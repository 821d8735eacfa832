"""Tables maintained incrementally with Structured Streaming. Results stay correct with late and duplicate rows."""

from patchscout.streaming.folders import FolderMatches, watch_folder
from patchscout.streaming.reports import CurrentMatches, HourlyMatches, Sightings
from patchscout.streaming.requests import RequestAnswers
from patchscout.streaming.scans import AssembledScans

__all__ = [
    "AssembledScans",
    "CurrentMatches",
    "FolderMatches",
    "HourlyMatches",
    "RequestAnswers",
    "Sightings",
    "watch_folder",
]
