"""Structured Streaming jobs that update tables as data arrives.

Each job takes a streaming DataFrame and an output folder, which also holds its checkpoint, so a
restart with the same folder neither loses nor duplicates rows. With a trigger interval in ``every``
(such as "10 minutes") the job keeps running; otherwise it processes the available data and stops.
Readings can arrive a year late and must still be included, so no watermarks are used.
"""
