"""Column expressions for dirty text. They return null on invalid input and never raise.

None of them depends on the session's time zone or ANSI mode.
"""
