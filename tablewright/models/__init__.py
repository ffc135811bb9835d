"""Supervised models.

All models train on a DataFrame of examples with a unique integer ``id``, a numeric ``label`` and
dense or sparse ``features``. A classifier's ``transform`` adds ``score``, the probability of label
1, and ``predicted``; a regressor's adds ``predicted``.
"""
