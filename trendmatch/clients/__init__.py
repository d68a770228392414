"""Adapters to outside services: a language model, a trend provider and a search index.

Clients are passed in by the caller and hold their own credentials; this
package only defines how Spark partitions the calls, retries them and
records their answers.
"""
