"""Operations that prepare text for language-model training.

Cleaning and selection (quality and toxicity scores, exact and near-duplicate removal,
repeated passages, licence notices), mixing of sources, web archives and tokenisation.
"""
