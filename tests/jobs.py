"""Find a job function of the plans package by its name."""

from jobpulse.__main__ import available_jobs


def job(name: str):
    return available_jobs()[name]
