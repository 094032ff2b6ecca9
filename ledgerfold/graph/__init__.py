"""Algorithms on the graph that bilateral netting produces for each book.

All functions take *edges*: the book columns, ``acc_from``, ``acc_to`` and a positive ``quantity``,
with at most one row per pair of accounts, as returned by ``net_bilateral``.
"""
