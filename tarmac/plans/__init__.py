"""End-to-end jobs over a data folder of delivered tables.

Every public job takes ``(spark, data_dir)``, reads the delivered tables of
that folder, lands the tables it is meant to keep under the session's shared
folder (see :mod:`tarmac.session`) and returns its result as a DataFrame.
"""
