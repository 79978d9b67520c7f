FROM training_validity
