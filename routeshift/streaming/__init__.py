"""Structured Streaming jobs that update tables as new files arrive.

Each job owns one folder, which holds its tables and its ``checkpoint``. A job restarted on the same folder resumes
from that checkpoint. No job uses a watermark, so late-arriving timetable rows are never dropped.
"""
