"""Preparation of text corpora for training language models.

Each module holds one operation as functions over DataFrames; ``queries``
applies them to stored tables with production settings.
"""
