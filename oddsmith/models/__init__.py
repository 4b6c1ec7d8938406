"""Feature encoding and model training, selection, persistence and scoring.

Every fit runs as a series of Spark jobs over the training rows. Only data whose size is bounded by
the model, such as weights, vocabularies and trees, is collected to the driver.
"""
