"""Structured Streaming jobs whose results match a batch run over the same events.

Events can arrive weeks late and none may be dropped, so there is no watermark for evicting state.
See `state` for how the jobs retain state while reading only the part that a batch affects.
Every write is tagged with its batch ID, so replaying a batch after a restart is idempotent.
"""
