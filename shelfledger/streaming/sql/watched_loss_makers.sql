SELECT * EXCLUDE (level, classification, stores_stocking) FROM gold_loss_makers
