-- same as: churn_scores
