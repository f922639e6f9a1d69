"""Column expressions: calendar attributes, Easter, holiday rules, working days.

Every function here takes and returns Spark ``Column`` objects built from
built-in functions, so they run inside whole-stage code generation and can be
used in ``select``, ``withColumns``, ``filter`` and higher-order lambdas alike.
"""
