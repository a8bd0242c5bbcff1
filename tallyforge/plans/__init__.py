"""Analytics pipelines, with one package per business domain.

In each package, the topic modules define DataFrame transformations, ``queries`` binds them to a
directory of raw tables, and ``expected_sql`` provides reference DuckDB SQL for the exact results.
"""
