"""Binary classifiers and their validation.

All folds and hyperparameter settings of a model are fitted together, so that they share each pass over the data.
``dataset`` describes the models' input rows, and ``validation`` their output scores.
"""
