"""Machine learning models: classifiers, estimators, clustering and recommenders."""
