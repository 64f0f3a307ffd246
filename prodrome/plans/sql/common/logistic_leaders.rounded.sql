-- uses: leaders
SELECT id, model_name, disease, best_probability AS probability FROM leaders WHERE model_name = 'logistic_regression'
