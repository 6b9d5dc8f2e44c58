"""Wine grade classification from laboratory assays, using three boosting algorithms."""
