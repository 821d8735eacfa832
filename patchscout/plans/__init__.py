"""Whole jobs, from stored input to result.

Jobs on tables take the session and ``data_dir``, the folder of the tables that
:mod:`patchscout.sources.tables` describes. A job that stores something also takes ``output``; a
rerun replaces what is current there, and without it the job writes to a new workspace. Jobs on
picture files take folders instead; see :mod:`patchscout.plans.folders`.
"""
