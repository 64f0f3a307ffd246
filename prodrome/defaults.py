"""Constants shared across tables, and default study parameters for jobs."""

# Data splits and prediction runs.
TRAIN = "train"
VALIDATE = "validate"
TEST = "test"
FULL_RUN = "full"
QUESTIONNAIRE_RUN = "questionnaire"

# Model names: the differential model, then the four families of one-vs-rest classifiers.
COMPOSITION = "composition"
LOGISTIC = "logistic_regression"
DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
GRADIENT_BOOST = "gradient_boost"
MODEL_FAMILIES = (LOGISTIC, DECISION_TREE, RANDOM_FOREST, GRADIENT_BOOST)

# Non-evidence features.
INTERCEPT = "(Intercept)"
BIAS = "(Bias)"
AGE = "AGE"
SEX = "SEX"

# Sentinel labels for "no diagnosis" or "no selection", and for the aggregate over all pathologies.
NA_LABEL = "NA"
OVERALL_LABEL = "(all)"

# Evidence tokens with a value have the format code_@_value.
VALUE_SEPARATOR = "_@_"

# High-cardinality multi-choice evidences keep their most frequent values; the rest are collapsed into Others.
COLLAPSED_CODES = ("E_55", "E_57", "E_133", "E_152")
MAX_CATEGORIES = 10
OTHERS_LABEL = "Others"

# Differentials: the score imputed for unlisted conditions, the minimum share for including a diagnosis,
# and the lower threshold for diseases with severity <= SEVERITY_LIMIT (1 is the most severe).
MISSING_CONDITION_SCORE = 1e-7
SHARE_THRESHOLD = 0.01
SEVERE_SHARE_THRESHOLD = 0.001
SEVERITY_LIMIT = 2
# Candidate values, in thousandths, for the sweep that tunes these thresholds.
SWEEP_PERMILLES = (5, 10, 20, 50)

# Single diagnosis: probabilities are rounded to two decimals, and 0.5 or higher is a positive prediction.
PROBABILITY_DECIMALS = 2
POSITIVE_THRESHOLD = 0.5
TRAINING_SEED = 0

# Sizes and seeds of the validation samples used for evaluation and explanation.
EVALUATION_SIZE, EVALUATION_SEED = 132_448, 31
EXPLANATION_SIZE, EXPLANATION_SEED = 100, 0

# Decimal places of the misdiagnosis graph's edge weights, for the full run and for all other runs.
FULL_WEIGHT_DECIMALS, OTHER_WEIGHT_DECIMALS = 3, 5

# Questionnaire: questions per interview, and the candidate budgets for the sweep that tunes it.
QUESTION_BUDGET = 25
SWEEP_BUDGETS = (*range(5, 208, 5), 208)

# Symptom checker: maximum words per complaint in the search box, and the dimension of the supplied text embeddings.
COMPLAINT_WORDS = 100
EMBEDDING_DIM = 32
# The complaint matcher is trained on visits before this date (UTC).
MATCHER_CUTOFF_DATE = "2024-03-01"

# Number of entries in each "most frequent" or "most important" report.
TOP_N = 10
